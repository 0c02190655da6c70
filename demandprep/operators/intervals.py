"""Overlap joins on time or numeric intervals, and sessionization of nearby spans."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.functions.calendar import microseconds, time_bucket_index
from demandprep.operators.joins import two_sided_salted_join
from demandprep.operators.ordered import with_running_max
from demandprep.operators.tables import (
    named,
    resolve_name_collisions,
    record,
    require_same_tick_unit,
    to_ticks,
)
from demandprep.session import saved


def interval_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_bounds: tuple[str, str],
    right_bounds: tuple[str, str],
    bin_width: int | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join rows with equal join keys ``by`` and overlapping intervals, returning each pair once.

    Bounds are inclusive; to join on a point, use the same column for both. A row with a null key or bound, or
    that ends before it starts, never matches. The result has the columns of both sides, with the right ones
    named by `resolve_name_collisions`. With ``keep_unmatched``, this is a left outer join.

    Each interval is exploded to every bin of ``bin_width`` ticks (see `to_ticks`) that it touches. The sides
    are joined by bin, and a pair is kept only in the bin where its overlap starts. The bin width defaults to
    the mean interval length, which gives at most three entries per interval on average. Bins that are skewed
    on either or both sides are salted across tasks.
    """
    if bin_width is not None and bin_width <= 0:
        raise ValueError("a bin needs a positive width")
    require_same_tick_unit(left.select(*left_bounds), right.select(*right_bounds))
    right_aliases = resolve_name_collisions(
        left.columns, [name for name in right.columns if name not in by]
    )
    sides = _prepare_intervals(left, by, left_bounds, left.columns), _prepare_intervals(
        right, by, right_bounds, list(right_aliases)
    )
    right_columns = {
        alias: F.col("right.row")[name] for name, alias in right_aliases.items()
    }
    matched_df = _find_overlapping_pairs(*map(saved, sides), bin_width).select(
        "left.row.*", *named(right_columns)
    )
    if not keep_unmatched:
        return matched_df
    unmatched_df = _flag_overlaps(left, right, by, left_bounds, right_bounds).filter(
        ~F.col("overlaps")
    )
    return matched_df.unionByName(
        unmatched_df.select("row.*"), allowMissingColumns=True
    )


def with_overlap_flag(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_bounds: tuple[str, str],
    right_bounds: tuple[str, str],
    flag_col: str,
) -> DataFrame:
    """Flag each left row that would have a match in an `interval_join`, for use in a semi or anti join.

    A row matches if, among the right intervals starting at or before its end, the maximum end is at or after
    its start. No pairs are generated, so the cost is that of a sort even when all intervals overlap.
    """
    require_same_tick_unit(left.select(*left_bounds), right.select(*right_bounds))
    flagged_df = _flag_overlaps(left, right, by, left_bounds, right_bounds)
    return flagged_df.select(
        F.col("row").withField(flag_col, F.col("overlaps")).alias("row")
    ).select("row.*")


def events_to_spans(events: DataFrame, by: Sequence[str], time_col: str) -> DataFrame:
    """Convert each event to a zero-length span for `merge_spans`."""
    return events.select(
        *by, F.col(time_col).alias("first_at"), F.col(time_col).alias("last_at")
    )


def merge_spans(spans: DataFrame, by: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's spans (``first_at``, ``last_at``) that are at most ``gap`` apart into sessions.

    Sessions are themselves spans, so they can be merged with later ones. Spans that start in the same
    ``gap``-wide bucket (see `time_bucket_index`) always share a session and are pre-aggregated before the
    shuffle. The session window therefore sees at most one row per bucket, however many events a key has.
    """
    bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    buckets = spans.groupBy(
        *by, time_bucket_index(F.col("first_at"), gap).alias("slot")
    ).agg(*bounds)
    timeout_micros = (
        F.unix_micros("last_at") - F.unix_micros("first_at") + microseconds(gap)
    )
    session = F.session_window(
        "first_at", F.make_interval(secs=timeout_micros.cast("decimal(19)") / 1_000_000)
    )
    return buckets.groupBy(*by, session).agg(*bounds).select(*by, "first_at", "last_at")


def _find_overlapping_pairs(
    left: DataFrame, right: DataFrame, bin_width: int | None
) -> DataFrame:
    start = F.col("interval.start")
    end = F.col("interval.end")
    lengths = left.select(end - start).union(right.select(end - start)).toDF("length")
    width = bin_width or lengths.agg(F.avg("length")).first()[0] or 1

    def bin_index(point: Column) -> Column:
        return F.floor(point / width)

    def explode_bins(side: DataFrame, name: str) -> DataFrame:
        bins = F.explode(F.sequence(bin_index(start), bin_index(end)))
        return side.select("group", bins.alias("bin"), F.col("interval").alias(name))

    candidate_pairs = two_sided_salted_join(
        explode_bins(left, "left"), explode_bins(right, "right"), ["bin", "group"]
    )
    overlap_start = F.greatest("left.start", "right.start")
    overlap_end = F.least("left.end", "right.end")
    return candidate_pairs.filter(
        (overlap_start <= overlap_end) & (bin_index(overlap_start) == F.col("bin"))
    )


def _flag_overlaps(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_bounds: tuple[str, str],
    right_bounds: tuple[str, str],
) -> DataFrame:
    """Return each left ``row`` with an ``overlaps`` flag that is true if it overlaps any right interval."""
    start, end = (to_ticks(left, name) for name in left_bounds)
    queries = left.select(
        *named(
            {"group": F.struct(*by), "time": end, "start": start, "row": F.struct("*")}
        )
    )
    right_intervals = _prepare_intervals(
        right, by, right_bounds, list(right_bounds[:1])
    )
    candidates = right_intervals.select("group", "interval.start", "interval.end").toDF(
        "group", "time", "offer"
    )
    has_overlap = (F.col("start") <= F.col("time")) & (F.col("start") <= F.col("offer"))
    return with_running_max(queries, candidates).select(
        "row", has_overlap.eqNullSafe(True).alias("overlaps")
    )


def _prepare_intervals(
    df: DataFrame, by: Sequence[str], bounds: tuple[str, str], payload_cols: list[str]
) -> DataFrame:
    start, end = (to_ticks(df, name) for name in bounds)
    interval = record(start=start, end=end, row=F.struct(*payload_cols)).alias(
        "interval"
    )
    return (
        df.dropna(subset=list(by))
        .filter(start <= end)
        .select(F.struct(*by).alias("group"), interval)
    )
