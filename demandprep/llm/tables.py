"""Helpers for numbering narrow per-document result tables and joining them back to the full rows.

Operators work on narrow rows that identify a document by the ``key`` from `wrap_with_content_key`, so the
texts are shuffled at most once, and null or duplicate ids need no special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from demandprep.operators.joins import salted_join
from demandprep.session import saved

KEY_TYPE = "struct<high: long, low: long>"
MAX_BROADCAST_BYTES = 32 << 20
# monotonically_increasing_id() stores the row index in this many low bits, and the partition id above them.
PLACE_BITS = 33


def join_lookup_table(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, spread_by: str
) -> DataFrame:
    """Join a materialized table to rows with skewed keys: by broadcast if it is small, else by `salted_join`."""
    if _is_broadcastable(table):
        return rows.join(F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, how, spread_by)


def content_key(*columns: Column) -> Column:
    """Return a non-null 128-bit hash of the columns that distinguishes nulls from other values."""
    parts = [
        part for column in columns for part in (column.isNull(), column.cast("string"))
    ]
    return F.struct(
        F.xxhash64(F.lit(0), *parts).alias("high"),
        F.xxhash64(F.lit(1), *parts).alias("low"),
    )


def wrap_with_content_key(rows: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid column name collisions, and add its content hash as ``key``."""
    key = content_key(*(F.col("row")[name] for name in rows.columns))
    return rows.select(F.struct("*").alias("row")).select(key.alias("key"), "row")


def with_rows(results: DataFrame, rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Join each result to its full ``row`` on ``key``, matching once even if that row has duplicates.

    ``keys`` is a narrow table with the key of every row, used to find duplicate keys. Only those keys can
    have many results; if there are none, a shuffled hash join is used and the texts are never sorted.
    """
    keyed_df = wrap_with_content_key(rows)
    dup_keys = saved(
        keys.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    if dup_keys.isEmpty():
        return keyed_df.join(results.hint("shuffle_hash"), "key")
    unique_df, dup_df = (
        join_lookup_table(keyed_df, dup_keys, ["key"], how, "key")
        for how in ("left_anti", "left_semi")
    )
    deduplicated_df = unique_df.unionByName(dup_df.dropDuplicates(["key"]))
    return salted_join(
        saved(results), deduplicated_df, ["key"], "inner", spread_by="key"
    )


def unwrap_rows(frame: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_columns``, which overwrite any fields of the same name."""
    row = F.col("row")
    for name in extra_columns:
        row = row.withField(name, F.col(name))
    return frame.select(row.alias("row")).select("row.*")


def recounted(documents: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if it exists as an integer column. Overflowing values become null."""
    data_type = dict(documents.dtypes).get("n_chars")
    if data_type not in ("tinyint", "smallint", "int", "bigint"):
        return documents
    return documents.withColumn("n_chars", F.length("text").try_cast(data_type))


def with_global_offset(
    frame: DataFrame, order_by: Sequence[Column], size: str | None = None
) -> DataFrame:
    """Add ``number`` to a narrow table: the count, or sum of ``size``, of the preceding rows in sort order.

    Each range partition is counted separately, and only the per-partition totals go through a single task.
    Tied rows are numbered consecutively and may span partitions, so a frequent value cannot cause skew.
    """
    with_ids_df = saved(frame.withColumn("place", F.monotonically_increasing_id()))
    sorted_df = with_ids_df.repartitionByRange(*order_by, "place").sortWithinPartitions(
        *order_by, "place"
    )
    indexed_df = saved(sorted_df.withColumn("place", F.monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("range", F.shiftright("place", PLACE_BITS))

    totals = indexed_df.groupBy("range").agg(F.sum(size or F.lit(1)).alias("total"))
    offsets = saved(
        totals.select(
            "range",
            exclusive_running_sum("total", Window.orderBy("range")).alias(
                "range_start"
            ),
        )
    )
    if size:
        local_offset = exclusive_running_sum(
            size, Window.partitionBy("range").orderBy("place")
        )
    else:
        local_offset = F.col("place") % (1 << PLACE_BITS)
    indexed_df = indexed_df.join(F.broadcast(offsets), "range")
    return indexed_df.select(
        *frame.columns, (F.col("range_start") + local_offset).alias("number")
    )


def exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    """Return the running sum of a column over an ordered window, excluding the current row."""
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )


def _is_broadcastable(table: DataFrame) -> bool:
    (size_bytes,) = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES
