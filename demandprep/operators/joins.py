"""Join helpers, each with an explicit join strategy.

Spark's size estimates treat an array as a single element and ignore the rows added by exploding it, so
anything derived from the sales matrix is underestimated about a thousandfold. Such a table must never
be left to automatic broadcasting; these helpers control the join strategy and the build side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.operators.days import DayAxis
from demandprep.operators.tables import union_with_label
from demandprep.schemas import SERIES_KEY
from demandprep.session import saved

MAX_BROADCAST_KEYS = 1_000_000
MIN_SLICE_ROWS = 128
MAX_HOT_KEYS = 100_000
MAX_FILTER_CELLS = 1 << 21


def is_broadcastable(key_count: int) -> bool:
    """Return whether ``key_count`` is within the broadcast limit."""
    return key_count <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame, key_count: int | None = None) -> DataFrame:
    """Hint a broadcast join for materialized key columns if ``key_count`` is small, else a sort-merge join.

    Keys compress so well that their size on disk says nothing about their size in memory.
    """
    key_count = keys.count() if key_count is None else key_count
    return F.broadcast(keys) if is_broadcastable(key_count) else keys.hint("merge")


def join_calendar(
    rows: DataFrame, days: DayAxis, *columns: str, on: str = "d", how: str = "left"
) -> DataFrame:
    """Broadcast-join calendar columns on day label, ``date`` or ``day_no``. The axis size is already validated."""
    return rows.join(F.broadcast(days.table(on, *columns)), on, how)


def join_series(left: DataFrame, series_df: DataFrame, how: str = "left") -> DataFrame:
    """Join a table with one row per series by sort-merge, which can spill. Use `salted_join` for skewed series."""
    return left.join(series_df.hint("merge"), SERIES_KEY, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, spread_by: str
) -> DataFrame:
    """Run an inner or left sort-merge join, salting hot keys to spread their rows across tasks.

    The salt is a hash of the partition id and the ``spread_by`` column, so it is stable across task retries.
    Matching ``table`` rows are replicated to every salt bucket. Skew is detected by row count, whereas
    adaptive query execution sees only compressed bytes. The bucket size grows with the data, so fewer than
    `MAX_HOT_KEYS` keys need multiple buckets, which bounds the broadcast. Key types must match on both sides.
    """
    key_hash = F.xxhash64(*keys)
    count = F.col("count")
    frequent_keys = saved(
        rows.groupBy(key_hash.alias("key_hash")).count().filter(count > MIN_SLICE_ROWS)
    )
    (frequent_row_count,) = frequent_keys.agg(F.sum(count)).first()
    rows_per_bucket = max(MIN_SLICE_ROWS, (frequent_row_count or 0) / MAX_HOT_KEYS)
    hot_keys = F.broadcast(frequent_keys.filter(count > rows_per_bucket))
    num_buckets = F.coalesce(F.ceil(count / rows_per_bucket), F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_counts = side.withColumn("key_hash", key_hash).join(
            hot_keys, "key_hash", "left"
        )
        return with_counts.select(*side.columns, salt.alias("salt"))

    salted_df = add_salt(
        rows, F.pmod(F.xxhash64(spread_by, F.spark_partition_id()), num_buckets)
    )
    replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Run an inner sort-merge join of materialized tables whose keys may be skewed on either or both sides.

    Each side of a key is split into salt buckets as in `salted_join`, and every pair of left and right buckets
    is joined separately. A row is replicated once per bucket of the other side, so a key that is hot on only
    one side replicates just its few matching rows. `MAX_HOT_KEYS` bounds the broadcast here too.
    """
    key_types = left.select(*keys).union(right.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(key.name).cast(key.dataType) for key in key_types)
    ).alias("key_hash")
    sides = {"left_slice": left, "right_slice": right}
    count = F.col("count")
    key_hashes = union_with_label(
        "side", {name: side.select(key_hash) for name, side in sides.items()}
    )
    frequent_keys = saved(
        key_hashes.groupBy("key_hash", "side").count().filter(count > MIN_SLICE_ROWS)
    )
    (frequent_row_count,) = frequent_keys.agg(F.sum(count)).first()
    rows_per_bucket = max(MIN_SLICE_ROWS, (frequent_row_count or 0) / MAX_HOT_KEYS)
    by_side = (
        frequent_keys.filter(count > rows_per_bucket)
        .groupBy("key_hash")
        .pivot("side", list(sides))
    )
    hot_keys = F.broadcast(by_side.agg(F.max(F.ceil(count / rows_per_bucket))))

    def add_salts(this_side: str, other_side: str) -> DataFrame:
        num_buckets = {name: F.coalesce(name, F.lit(1)) for name in sides}
        salt = F.pmod(
            F.xxhash64(*sides[this_side].columns, F.spark_partition_id()),
            num_buckets[this_side],
        )
        replica_salt = F.explode(F.sequence(F.lit(0), num_buckets[other_side] - 1))
        with_counts = (
            sides[this_side].select("*", key_hash).join(hot_keys, "key_hash", "left")
        )
        return with_counts.select(
            *sides[this_side].columns,
            salt.alias(this_side),
            replica_salt.alias(other_side),
        )

    return (
        add_salts(*sides)
        .join(add_salts(*reversed(sides)).hint("merge"), [*keys, *sides])
        .drop(*sides)
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of 64-bit hashes, used to pre-filter a large table before a shuffle.

    Each hash sets four bits in one 64-bit word. The filter has at most `MAX_FILTER_CELLS` words, so it can
    always be broadcast; adding hashes only raises the false positive rate. That rate is about one in 4,000
    for up to two million hashes, and one in 30 at sixteen million.
    """

    cells: DataFrame
    size: int

    @classmethod
    def of(cls, table: DataFrame, value: Column) -> BloomFilter:
        """Build a filter from the hash ``value`` of each row of a materialized table."""
        size = min(max(table.count(), 1), MAX_FILTER_CELLS)
        by_word = table.groupBy(_bloom_word_index(value, size).alias("filter_cell"))
        return cls(
            saved(by_word.agg(F.bit_or(_bloom_bit_mask(value)).alias("filter_bits"))),
            size,
        )

    def flagged(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add a boolean column that is true if the row's hash may be in the filter (false positives are possible)."""
        word_index = _bloom_word_index(value, self.size)
        bit_mask = _bloom_bit_mask(value)
        probed_df = rows.join(
            F.broadcast(self.cells), word_index == F.col("filter_cell"), "left"
        )
        might_contain = F.col("filter_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
        return probed_df.withColumn(name, might_contain).drop(*self.cells.columns)

    def passing(self, rows: DataFrame, value: Column) -> DataFrame:
        """Return the rows whose hash may be in the filter (see `flagged`)."""
        return (
            self.flagged(rows, value, "passes_filter")
            .filter("passes_filter")
            .drop("passes_filter")
        )


def semi_join_series(series_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Keep the series that appear in the materialized ``rows``. If there are few, ``series_df`` is not shuffled."""
    return series_df.join(
        broadcast_if_small(distinct_series(rows)), SERIES_KEY, "left_semi"
    )


def hash_join_series(daily_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Add a few per-series values to daily rows, using a shuffle hash join to avoid sorting them.

    Each task hashes only its own partition of ``series_df``: one narrow row per full history that it reads.
    """
    return daily_df.join(series_df.hint("shuffle_hash"), SERIES_KEY, "left")


def find_orphan_series(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the series that appear in ``rows`` but not in ``reference_df``, each with its ``row_count``."""
    series_counts = (
        rows.dropna(subset=SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("row_count"))
    )
    return join_series(series_counts, distinct_series(reference_df), "left_anti")


def distinct_series(rows: DataFrame) -> DataFrame:
    """Return the distinct series keys of a table."""
    return rows.select(*SERIES_KEY).distinct()


def _bloom_word_index(value: Column, size: int) -> Column:
    return F.shiftrightunsigned(value, 24) % size


def _bloom_bit_mask(value: Column) -> Column:
    """Build a mask of four bit positions taken from the low 24 bits of the hash."""
    one = F.lit(1).cast("long")
    positions = (
        F.shiftrightunsigned(value, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, position) for position in positions),
    )
