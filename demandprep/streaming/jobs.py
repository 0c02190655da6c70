"""Shared infrastructure for streaming jobs: the file source, exactly-once batch processing and query startup."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from demandprep.errors import MissingOutputError
from demandprep.operators.tables import nan_as_null
from demandprep.session import is_local, set_if_unset
from demandprep.sources.formats import parquet_scan, parquet_sink
from demandprep.sources.storage import Location
from demandprep.sources.versioned import SoftDeleteTable, VersionedTable

MAX_BYTES_PER_BATCH = 64 * 2**30
DEDUP_BUCKETS = 64
MIN_STATE_PARTITIONS = 200
MAX_OPEN_PARTITIONS_PER_CORE = 16
STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_STREAM_START_LOCK = threading.Lock()


def read_parquet_stream(
    source: Location, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single file, as a stream.

    Files are read regardless of their modification time. A backlog is processed in batches of bounded size.
    """
    reader = source.spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    if source.is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        return nan_as_null(reader.parquet(f"{source.path[:-1]}[{source.path[-1]}]"))
    return nan_as_null(reader.parquet(source.path))


def deduplicate_stream(stream: DataFrame, *id_columns: str) -> DataFrame:
    """Deduplicate by ``id_columns``, emitting each row in its first batch, however late a duplicate arrives.

    State holds only the IDs. If an ID column has a watermark, IDs older than it are evicted and rows older
    than it are dropped. A first pass deduplicates within salted groups to avoid skew, so a heavily duplicated
    row reaches its final task only a few times.
    """
    salted_df = stream.withColumn("salt", F.spark_partition_id() % DEDUP_BUCKETS)
    return (
        salted_df.dropDuplicates([*id_columns, "salt"])
        .drop("salt")
        .dropDuplicates(list(id_columns))
    )


@dataclass(frozen=True)
class StreamJob:
    """A stream, the handler that writes its batches to stored tables, and its result table.

    ``apply(batch, version)`` must commit to each of its tables under that version, so a batch replayed after
    an interruption only updates the tables it had not yet committed to. If ``idle_batches`` is false, work
    triggered by an advancing watermark is deferred until the next batch with input.
    """

    folder: Location
    stream: DataFrame
    apply: Callable[[DataFrame, int], None]
    result: VersionedTable | SoftDeleteTable
    output_mode: str = "update"
    idle_batches: bool = True

    def start(self, **trigger_options: object) -> StreamingQuery:
        """Start or resume the job, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        checkpoint = self.folder / "checkpoint"
        if self.result.version() and not checkpoint.exists():
            raise MissingOutputError(
                f"{checkpoint.path} is gone, so new batches would be taken for old ones"
            )
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint.path)
            .foreachBatch(self._land_and_apply)
            .trigger(**trigger_options)
        )
        with _STREAM_START_LOCK, _use_state_store_defaults(
            self.folder.spark, self.idle_batches
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result table."""
        self.start(availableNow=True).awaitTermination()
        return self.result.read()

    def _land_and_apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage the batch as Parquet before passing it to the handler.

        The batch is then computed once, has size statistics, and is joined in the caller's session, where
        adaptive query execution handles skewed keys; AQE is disabled in a stateful stream's own session.
        """
        staging_path = (self.folder / "latest_batch").path
        parquet_sink(batch_df, staging_path)
        self.apply(
            parquet_scan(self.folder.spark, staging_path, batch_df.schema), batch_id + 1
        )


@contextmanager
def _use_state_store_defaults(
    spark: SparkSession, idle_batches: bool
) -> Iterator[None]:
    """Temporarily default to a RocksDB state store with enough partitions to scale; session settings take priority.

    Even a few days of state for a large feed exceed the heap. The partition count is fixed at the first start,
    when the cluster may not have scaled up yet.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        1 if is_local(spark) else MIN_STATE_PARTITIONS,
    )
    defaults = {
        f"{STATE_STORE_PREFIX}.providerClass": ROCKSDB_PROVIDER,
        f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        # Each operator has one store per partition, and each store would preallocate megabytes of disk.
        f"{STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(idle_batches).lower(),
    }
    if (
        spark.conf.get(f"{STATE_STORE_PREFIX}.providerClass", ROCKSDB_PROVIDER)
        == ROCKSDB_PROVIDER
    ):
        # Keep a stream-stream join's four state tables in one store. A resumed job keeps its original format.
        defaults["spark.sql.streaming.join.stateFormatVersion"] = "3"
    effective_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", str(num_partitions))
    )
    if (
        effective_partitions
        > MAX_OPEN_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    ):
        # Every open store uses off-heap memory, so with this many partitions, unload each after its task.
        defaults[f"{STATE_STORE_PREFIX}.unloadOnCommit"] = "true"
    applied_keys = set_if_unset(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
