"""Helpers for running this package's Arrow code in Spark tasks, in batches of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandprep.session import resolve_work_dir
from demandprep.sources.storage import Location

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, object]

MAX_BATCH_BYTES = 8 << 20
PACKAGE_DIR = Path(__file__).resolve().parents[1]

_SHIP_LOCK = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it doesn't need to be installed there."""
    # A package imported from an archive was submitted with --py-files, so the executors already have it.
    with _SHIP_LOCK:
        if PACKAGE_DIR.is_dir() and spark.sparkContext not in _shipped_contexts:
            target = Location(spark, f"{resolve_work_dir(spark)}.zip")
            target.write_bytes(build_package_zip())
            spark.sparkContext.addPyFile(target.address)
            _shipped_contexts.add(spark.sparkContext)


def build_package_zip() -> bytes:
    """Build an importable zip archive of the package's modules and JSON config files."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in sorted(
            file for file in PACKAGE_DIR.rglob("*") if file.suffix in (".py", ".json")
        ):
            archive.writestr(
                file.relative_to(PACKAGE_DIR.parent).as_posix(), file.read_bytes()
            )
    return buffer.getvalue()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column dicts, selecting and casting the columns in ``ddl``."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def batch_to_columns(batch: pa.RecordBatch) -> Columns:
    return dict(zip(batch.schema.names, batch.columns, strict=True))


def split_batches(
    batches: Batches, column: str, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, or a single oversized row."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ``[start, end)`` ranges whose sizes sum to at most ``limit``, or that hold one oversized element."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def rebatch_by_group(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by a numeric column so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        values = combined[column].to_numpy()
        last_group_start = int(np.searchsorted(values, values[-1]))
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each element, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the slices of ``values`` between consecutive offsets."""
    byte_offsets = np.multiply(offsets, values.itemsize, dtype=np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
