"""Shuffle daily rows as compressed Arrow batches.

One day of a series takes a few bytes in columnar form, but over a hundred as a row in a sort. Each task
therefore packs its rows into compressed batches per group, and Spark shuffles and sorts the batches instead.

Functions that run on executors are nested so that the library does not need to be installed there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from demandprep.schemas import BIGINT, build_schema

# Approximate number of rows a task buffers before packing them.
BUFFERED_ROWS = 250_000
CONTENT = build_schema(parcel=BinaryType(), unpacked_bytes=BIGINT)
# Settings for jobs that send narrow rows to Python, where the row limit is enough to bound the batch size. With
# any lower byte limit, Spark recomputes the size of the whole batch after every row.
NARROW_ROWS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}


@dataclass(frozen=True)
class RowBatches:
    """A ``frame`` of compressed batches, each keyed by the ``by`` columns and holding rows of ``schema``."""

    frame: DataFrame
    by: Sequence[str]
    schema: StructType

    @classmethod
    def of(cls, rows: DataFrame, by: Sequence[str]) -> RowBatches:
        """Pack rows without a shuffle. Any order works, but input clustered by key gives larger batches."""
        by = list(by)
        packed_schema = StructType([*rows.select(*by).schema, *CONTENT])
        arrow_schema = to_arrow_schema(packed_schema)

        def encode_column(column: pa.Array) -> pa.Array:
            if column.type == pa.date32() and not column.null_count:
                return pa.array(np.diff(column.view(pa.int32()), prepend=np.int32(0)))
            if column.type != pa.string() and not pa.types.is_floating(column.type):
                return column
            encoded = column.dictionary_encode()
            if 2 * len(encoded.dictionary) > len(column):
                return column
            index_type = pa.from_numpy_dtype(
                np.min_scalar_type(len(encoded.dictionary))
            )
            return pa.DictionaryArray.from_arrays(
                encoded.indices.cast(index_type), encoded.dictionary, safe=False
            )

        def serialize_batch(batch: pa.RecordBatch) -> tuple[bytes, int]:
            batch = pa.record_batch(
                list(map(encode_column, batch.columns)), batch.schema.names
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write(batch)
            payload = sink.getvalue()
            return pa.compress(payload, "zstd", asbytes=True), payload.size

        def pack_groups(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            (combined,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
            keys = pa.table(combined.select(by)).append_column(
                "_at", pa.array(np.arange(len(combined)))
            )
            groups = keys.group_by(by, use_threads=False).aggregate([("_at", "list")])
            values = combined.drop_columns(by)
            payload_cols = zip(
                *(
                    serialize_batch(values.take(idx.values))
                    for idx in groups["_at_list"]
                ),
                strict=True,
            )
            columns = [*groups.select(by).columns, *map(pa.array, payload_cols)]
            return pa.table(columns, schema=arrow_schema).to_batches()

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffered = []
            for batch in filter(len, batches):
                buffered.append(batch)
                if sum(map(len, buffered)) >= BUFFERED_ROWS:
                    yield from pack_groups(buffered)
                    buffered = []
            if buffered:
                yield from pack_groups(buffered)

        return cls(
            rows.mapInArrow(pack_partition, packed_schema), by, rows.drop(*by).schema
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> RowBatches:
        """Apply ``func`` to the DataFrame of batches, for example to repartition or materialize it."""
        return replace(self, frame=func(self.frame))

    def map_groups(
        self, func: Callable[[dict, pa.Table], pa.Table], schema: StructType
    ) -> DataFrame:
        """Unpack each partition's groups in key order and call ``func`` with each key and its unsorted rows.

        The batches must already be partitioned on ``by``, and each group must fit in memory.
        """
        by = self.by
        arrow_schema = to_arrow_schema(self.schema)

        def decode_column(column: pa.Array, data_type: pa.DataType) -> pa.Array:
            is_delta_encoded = data_type == pa.date32() and column.type == pa.int32()
            return (pc.cumulative_sum(column) if is_delta_encoded else column).cast(
                data_type
            )

        def deserialize_batch(record: dict) -> pa.RecordBatch:
            payload = pa.decompress(record["parcel"], record["unpacked_bytes"], "zstd")
            batch = pa.ipc.open_stream(payload).read_next_batch()
            return pa.record_batch(
                list(map(decode_column, batch.columns, arrow_schema.types)),
                schema=arrow_schema,
            )

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (record for batch in batches for record in batch.to_pylist())
            for key, group in groupby(
                records, lambda record: {name: record[name] for name in by}
            ):
                table = pa.Table.from_batches(
                    map(deserialize_batch, group), arrow_schema
                ).combine_chunks()
                yield from func(key, table).to_batches()

        return self.frame.sortWithinPartitions(*by).mapInArrow(
            process_partition, schema
        )
