"""Parquet, CSV and JSON readers and writers with explicit schemas and lossless round trips."""

import re
from collections.abc import Collection, Sequence
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandprep.errors import InputError
from demandprep.functions.text import parse_as
from demandprep.operators.tables import nan_as_null
from demandprep.session import scan_with_config, with_session_config
from demandprep.settings import SNAP_FLAGS
from demandprep.sources.storage import Location

# RFC 4180 quoting, no trimming, and a header that must match in every file.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
STORED_CSV_OPTIONS = CSV_OPTIONS | {"multiLine": True, "nullValue": "\0"}
# Entries Spark creates in a table directory: data files, partitions, success markers and staging directories.
TABLE_ENTRY_PATTERN = re.compile(r"part-|\w+=|_SUCCESS|_temporary|\.spark-staging")
MALFORMED_COLUMN = "_malformed"
NANOSECONDS_PER_DAY = 86_400 * 10**9
# A task that writes to more partitions than this falls back to sorting its remaining rows.
CONCURRENT_WRITERS_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
WIDE_TABLE_COLUMN_THRESHOLD = 1000
SMALL_READER_BATCH_CONFIG = {"spark.sql.parquet.columnarReaderBatchSize": "64"}
# A high file open cost stops Spark from packing multiple files into one task.
FILE_PER_TASK_CONFIG = {"spark.sql.files.openCostInBytes": "1g"}
# A page of complete series contains every value of these columns, so min/max statistics cannot prune it.
RECURRING_COLUMNS = (
    *("wm_yr_wk", "weekday", "month", "event_name_1", *SNAP_FLAGS.values()),
    *("day_of_week", "is_holiday", "is_weekend", "snap"),
)
# Every series repeats the same dates and weeks. The codec compresses these repeats well in large
# plain-encoded pages, whereas dictionary encoding bit-packs them at varying offsets, which hides them.
DAILY_PARQUET_OPTIONS = {
    "parquet.enable.dictionary#date": False,
    "parquet.enable.dictionary#wm_yr_wk": False,
    "parquet.page.row.count.limit": 100_000,
    "parquet.size.statistics.enabled": False,
    **{
        f"parquet.column.statistics.enabled#{name}": False for name in RECURRING_COLUMNS
    },
}


def parquet_scan(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet as is, using ``schema`` if given and inferring it from the files otherwise."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def wide_parquet_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like `parquet_scan`, but use small reader batches at `WIDE_TABLE_COLUMN_THRESHOLD` or more columns.

    Assembling a row reads one value from each column's batch. At the default batch size, that many columns
    take tens of megabytes, far more than fits in the CPU cache.
    """
    if len(schema) < WIDE_TABLE_COLUMN_THRESHOLD:
        return parquet_scan(spark, path, schema)
    return scan_with_config(
        spark,
        SMALL_READER_BATCH_CONFIG,
        lambda session: parquet_scan(session, path, schema),
    )


def daily_parquet_scan(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table written by `daily_parquet_sink`, using one task per file.

    A daily row can compress to under a byte, so a task sized by bytes would get over 100 million rows.
    """
    return scan_with_config(
        spark, FILE_PER_TASK_CONFIG, lambda session: parquet_scan(session, path, schema)
    )


def read_raw_parquet(spark: SparkSession, path: str, date_column: str) -> DataFrame:
    """Read external Parquet with its inferred schema, replacing NaN with null.

    Timezone-naive timestamps in ``date_column`` become dates if all are at midnight; otherwise they stay
    timestamps. Spark cannot infer nanosecond timestamps, so those are read as longs and converted.
    """
    inference_session = spark.newSession()
    inference_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = nan_as_null(
        parquet_scan(spark, path, inference_session.read.parquet(path).schema)
    )
    raw_col = F.col(date_column)
    first_file = Location(spark, unquote(df.inputFiles()[0]))
    if dict(df.dtypes).get(date_column) == "timestamp_ntz":
        timestamp_col = raw_col
        date_col = raw_col.cast("date")
        is_midnight = raw_col == date_col.cast("timestamp_ntz")
    elif f" {date_column} (TIMESTAMP(NANOS,false))" in first_file.parquet_schema():
        epoch_micros = F.call_function(
            "div", raw_col - F.pmod(raw_col, F.lit(1000)), F.lit(1000)
        )
        timestamp_col = (
            F.expr("TIMESTAMP_NTZ '1970-01-01'")
            + F.lit(timedelta(microseconds=1)) * epoch_micros
        )
        date_col = F.date_from_unix_date(
            F.call_function("div", raw_col, F.lit(NANOSECONDS_PER_DAY)).cast("int")
        )
        is_midnight = raw_col % NANOSECONDS_PER_DAY == 0
    else:
        return df
    all_midnight = df.filter(~is_midnight).isEmpty()
    return df.withColumn(date_column, date_col if all_midnight else timestamp_col)


def parquet_sink(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, overwriting any existing table."""
    _create_overwrite_writer(frame, path).partitionBy(*partition_by).parquet(
        path, compression="zstd"
    )


def daily_parquet_sink(frame: DataFrame, path: str) -> None:
    """Like `parquet_sink`, with encoding options tuned for daily rows clustered by series."""
    _create_overwrite_writer(frame, path).options(**DAILY_PARQUET_OPTIONS).parquet(
        path, compression="zstd"
    )


def unsorted_parquet_sink(
    frame: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Like `parquet_sink`, but use concurrent writers instead of sorting rows by the partition columns.

    This suits tasks that explode series into rows that far exceed memory but compress to small files.
    """
    with with_session_config(frame, CONCURRENT_WRITERS_CONFIG) as df:
        parquet_sink(df, path, partition_by)


def write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    """Write Parquet, overwriting any existing table, and read it back."""
    parquet_sink(frame, path)
    return parquet_scan(frame.sparkSession, path, frame.schema)


def replace_partitions(
    frame: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the Parquet partitions present in ``frame`` (dynamic partition overwrite)."""
    _create_overwrite_writer(frame, path, "dynamic").partitionBy(*partition_by).parquet(
        path, compression="zstd"
    )


def csv_scan(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """Read CSV written by `csv_sink`, treating only empty, unquoted fields as null."""
    return spark.read.options(**STORED_CSV_OPTIONS).csv(path, schema)


def read_csv_permissive(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV written by `csv_sink` as strings, tolerating rows with too few or too many fields.

    Short rows are padded with nulls and long rows are truncated. Both are flagged in `MALFORMED_COLUMN`.
    """
    reader = spark.read.options(**STORED_CSV_OPTIONS).options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=MALFORMED_COLUMN
    )
    df = reader.csv(path, reader.csv(path).schema.add(MALFORMED_COLUMN, "string"))
    return df.withColumn(MALFORMED_COLUMN, F.isnotnull(MALFORMED_COLUMN))


def csv_sink(frame: DataFrame, path: str) -> None:
    """Write CSV with a header and nulls as empty fields, overwriting any existing table."""
    _create_overwrite_writer(frame, path).options(**CSV_OPTIONS).csv(path)


def json_scan(
    spark: SparkSession, path: str, schema: StructType | None, one_array: bool = False
) -> DataFrame:
    """Read JSON Lines or, if ``one_array`` is set, files that each contain a single array of records."""
    return spark.read.json(path, schema, mode="FAILFAST", multiLine=one_array)


def read_raw_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read external JSON, detecting whether it is JSON Lines or multiline arrays of records."""
    first_line = spark.read.text(path).filter(F.col("value").rlike(r"\S")).first()
    return json_scan(
        spark,
        path,
        schema,
        one_array=bool(first_line) and first_line.value.lstrip().startswith("["),
    )


def json_sink(frame: DataFrame, path: str) -> None:
    """Write JSON Lines with ISO dates, overwriting any existing table."""
    _create_overwrite_writer(frame, path).json(path, ignoreNullFields=False)


def read_raw_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    passthrough_prefix: str | None = None,
    line_breaks: bool = False,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read external CSV with a header, matching schema columns by name regardless of order or case.

    Common missing-value markers are read as null. Unparseable values raise an error, as do missing columns
    not in ``optional_columns``. Columns that start with ``passthrough_prefix`` are kept as strings.
    Allowing ``line_breaks`` inside fields makes the files non-splittable.
    """
    raw_df = spark.read.options(**CSV_OPTIONS, multiLine=line_breaks).csv(path)
    header = {name.lower(): name for name in raw_df.columns}
    missing_columns = [
        name
        for name in schema.names
        if name not in header and name not in optional_columns
    ]
    if missing_columns:
        raise InputError(f"{path} lacks the columns {', '.join(missing_columns)}")
    present_fields = (field for field in schema if field.name in header)
    typed_cols = (
        parse_as(F.col(header[f.name]), f.dataType, f.name).alias(f.name)
        for f in present_fields
    )
    passthrough_cols = (
        [raw_df.colRegex(f"`{re.escape(passthrough_prefix)}.*`")]
        if passthrough_prefix
        else []
    )
    return raw_df.select(*typed_cols, *passthrough_cols)


def _create_overwrite_writer(
    frame: DataFrame, path: str, overwrite_mode: str = "static"
) -> DataFrameWriter:
    """Create a writer that overwrites the table at ``path``.

    Spark deletes the target before reading any data, so reject paths that hold an input or unrelated files.
    """
    target = Location(frame.sparkSession, path)
    if target.exists():
        if target.holds_any(frame.inputFiles()):
            raise InputError(f"refusing to replace {path}, which is being read")
        if not _is_table_or_empty(target):
            raise InputError(
                f"refusing to replace {path}, which is not a table that Spark wrote"
            )
    return frame.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )


def _is_table_or_empty(target: Location) -> bool:
    if target.is_file():
        return False
    return not any(target.children()) or any(
        map(TABLE_ENTRY_PATTERN.match, target.children())
    )
