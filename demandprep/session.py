"""SparkSession setup and helpers for configuration, partition sizing and checkpointing."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

STARTUP_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Values set by the cluster or the caller take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Sales compress to about a byte per cell, so this is already tens of millions of cells per task.
    "spark.sql.files.maxPartitionBytes": "32m",
}
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
BYTES_PER_PARTITION = "spark.demandprep.inputBytesPerPartition"
DEFAULT_BYTES_PER_PARTITION = 32 << 20
# Above this limit, the overhead of tracking shuffle blocks outweighs the benefit of smaller partitions.
MAX_INITIAL_PARTITIONS = 100_000
# Sorting or aggregating this many narrow rows takes a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000


def build_session(
    app_name: str = "demandprep",
    master: str | None = None,
    config: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession for the CLI and tests. Jobs also run on any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_CONFIG | (config or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_if_unset(spark, SQL_DEFAULTS)
    if is_local(spark):
        set_if_unset(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def set_if_unset(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not yet set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def with_session_config(
    frame: DataFrame, settings: Mapping[str, str]
) -> AbstractContextManager[DataFrame]:
    """Yield ``frame`` in a cloned session with config overrides that do not affect other jobs."""
    return _share_with_session(_clone_session(frame.sparkSession, settings), frame)


def scan_with_config(
    spark: SparkSession,
    settings: Mapping[str, str],
    scan_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return a DataFrame in ``spark`` whose files are split and decoded with scan-specific config."""
    with _share_with_session(spark, scan_fn(_clone_session(spark, settings))) as df:
        return df


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the session's initial shuffle partition count to the input size.

    Adaptive query execution (AQE) coalesces small partitions but cannot split uniformly large ones, so the
    count must grow with the data. It is never lowered. Unlike an explicit ``repartition`` count, this still
    lets Spark coalesce the partitions of narrow tables and split skewed ones.
    """
    target_bytes = int(
        spark.conf.get(BYTES_PER_PARTITION, str(DEFAULT_BYTES_PER_PARTITION))
    )
    required = min(math.ceil(input_bytes / target_bytes), MAX_INITIAL_PARTITIONS)
    current = spark.conf.get(INITIAL_PARTITIONS_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if required > int(current):
        spark.conf.set(INITIAL_PARTITIONS_KEY, required)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="demandprep-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def get_run_dir(spark: SparkSession) -> str:
    """Return the shared subdirectory for this application's tables. It can be deleted after the run."""
    return f"{get_shared_dir(spark).rstrip('/')}/demandprep-{spark.sparkContext.applicationId}"


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return ``work_dir`` if given, otherwise a unique path under `get_run_dir`."""
    return work_dir or f"{get_run_dir(spark)}/{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so that it is computed once and survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def saved(frame: DataFrame, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``frame`` like `checkpointed`, but as Parquet to allow column pruning.

    ``settings`` apply only to the job that writes the table.
    """
    spark = frame.sparkSession
    path = resolve_work_dir(spark)
    with with_session_config(frame, settings) if settings else nullcontext(frame) as df:
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def readers_per_file(frame: DataFrame) -> int:
    """Return how many tasks should read each input file, or 1 if the scan already uses all cores.

    A few splits do not guarantee full parallelism, because all rows of a small file may be in one split.
    The split count does indicate the input size, so it caps the number of readers for tiny files.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    num_splits = _count_partitions(frame)
    if not 0 < num_splits <= 2 * num_cores:
        return 1
    return min(
        2 * num_splits, math.ceil(num_cores / (len(frame.inputFiles()) or num_cores))
    )


def get_task_count(frame: DataFrame) -> int:
    """Return the task count for an input: one per split, and at least one per core."""
    return max(
        frame.sparkSession.sparkContext.defaultParallelism, _count_partitions(frame)
    )


def get_task_count_for_rows(
    spark: SparkSession, num_rows: int, rows_per_task: int | None = None
) -> int:
    """Return a task count that bounds the rows per task, with at least one task per core.

    AQE sizes tasks by compressed bytes, but daily rows are twenty times larger in memory.
    The count is rounded up to a multiple of the core count so that no cores idle during the last wave.
    """
    num_cores = spark.sparkContext.defaultParallelism
    tasks_per_core = max(
        1, math.ceil(num_rows / (num_cores * (rows_per_task or ROWS_PER_TASK)))
    )
    return min(num_cores * tasks_per_core, MAX_INITIAL_PARTITIONS)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, with exact size statistics for the optimizer."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs don't leave cores idle."""
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(with_job_properties(action)) for action in actions]
        return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def _share_with_session(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    view_name = f"demandprep_{uuid.uuid4().hex}"
    frame.createGlobalTempView(view_name)
    try:
        yield spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with overrides, also copying pass-through config such as file system options."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # Application-wide config cannot be set at runtime, and already applies to every session.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def _count_partitions(frame: DataFrame) -> int:
    return frame.select().rdd.getNumPartitions()
