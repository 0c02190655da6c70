"""Skew-resistant ordered operators that never need a whole group in one task.

A window function sends each group to a single task, regardless of its size. These operators first
range-partition the rows into partitions of about equal size, identified by the ``stretch`` column. Each window
then covers one group within one partition, and state from earlier partitions comes from one summary row each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandprep.operators.tables import (
    named,
    resolve_name_collisions,
    record,
    require_same_tick_unit,
    to_ticks,
)
from demandprep.session import saved

GROUP = ["group_hash", "group"]
# Tie-break order at equal times: right rows sort before left rows, or after them in a strict join.
BEFORE, ASKING, AFTER = range(3)
# As-of join passes and the sign applied to their times: a forward pass is a backward pass on negated time.
PASSES = {
    "backward": {"earlier": 1},
    "forward": {"later": -1},
    "nearest": {"earlier": 1, "later": -1},
}


def in_stretches(
    frame: DataFrame, order: Sequence[Column | str], count: int | None = None
) -> DataFrame:
    """Range-partition and materialize the rows, adding a ``stretch`` ID that is non-decreasing in ``order``.

    Tied rows may span several partitions. If ``count`` is omitted, Spark chooses the number of partitions.
    """
    tagged_df = frame.withColumn("stretch", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        *([count] if count else []), *order, "stretch"
    )
    return saved(partitioned_df.withColumn("stretch", F.spark_partition_id()))


def with_running_max(
    left: DataFrame, right: DataFrame, strict: bool = False
) -> DataFrame:
    """Add to each left row the maximum ``offer`` in its ``group`` up to its ``time`` (exclusive if ``strict``).

    The result is null if no right row qualifies, as with a null time. ``right`` must have exactly these three
    columns, all non-null. Both sides are unioned and sorted, and a single pass carries the maximum forward to
    the left rows. The cost is therefore that of a sort, however many rows a group has on either side.
    """
    right = right.withColumn("turn", F.lit(AFTER if strict else BEFORE))
    union_df = left.withColumn("turn", F.lit(ASKING)).unionByName(
        right, allowMissingColumns=True
    )
    # Hash the keys after the union has coerced both sides to a common type.
    events_df = in_stretches(
        union_df.withColumn("group_hash", F.xxhash64("group")), [*GROUP, "time", "turn"]
    )

    # Seed each partition with the maximum offer of the last group that has one in the preceding partitions.
    last_group_max = F.max(
        F.when(F.col("turn") != ASKING, F.struct(*GROUP, "offer", "time", "turn"))
    )
    preceding = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    summary_df = events_df.groupBy("stretch").agg(last_group_max.alias("last"))
    seed_df = (
        summary_df.withColumn("last", F.max("last").over(preceding))
        .dropna()
        .select("stretch", "last.*")
    )

    group_window = Window.partitionBy("stretch", *GROUP).orderBy("time", "turn")
    running_max = F.max("offer").over(
        group_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = events_df.unionByName(seed_df, allowMissingColumns=True).withColumn(
        "offer", running_max
    )
    return filled_df.filter(F.col("turn") == ASKING).select(*left.columns, "offer")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    direction: str = "backward",
    ties: Sequence[str] = (),
    strict: bool = False,
    tolerance: int | None = None,
) -> DataFrame:
    """Join each left row to the right row that has the same ``by`` keys and is closest in time.

    ``direction`` selects the latest row at or before the left time (backward), the earliest at or after it
    (forward), or the closer of the two, preferring the earlier on a tie (nearest). The right columns are null
    if there is no match, as with a null key or time. If ``strict``, equal times do not match. ``tolerance``
    caps the time difference, in the units of `to_ticks`. Among right rows with the same time, the greatest by
    ``ties`` and then by the remaining columns wins. Right columns are named by `resolve_name_collisions`.

    No candidate pairs are generated: the cost is one `with_running_max` pass, or two for the nearest match.
    """
    if direction not in PASSES:
        raise ValueError(f"the direction must be one of {', '.join(PASSES)}")
    require_same_tick_unit(left.select(left_time), right.select(right_time))
    aliases = resolve_name_collisions(
        left.columns, [name for name in right.columns if name not in by]
    )
    payload = F.struct(*ties, *(name for name in aliases if name not in ties))
    join_key = F.struct(*by).alias("group")
    right_ticks = to_ticks(right, right_time)
    valid_right_df = right.dropna(subset=[*by, right_time])

    left_df = left.select(
        join_key,
        to_ticks(left, left_time).alias("asked_at"),
        F.struct("*").alias("row"),
    )
    for pass_name, sign in PASSES[direction].items():
        sign_col = F.lit(sign).cast("long")
        time = sign_col * right_ticks
        right_df = valid_right_df.select(
            join_key, *named({"time": time, "offer": record(time=time, match=payload)})
        )
        matched_df = with_running_max(
            left_df.withColumn("time", sign_col * F.col("asked_at")), right_df, strict
        )
        best = F.col("offer")
        candidate = record(
            distance=F.col("time") - best["time"],
            is_ahead=sign < 0,
            match=best["match"],
        )
        left_df = matched_df.select(
            *left_df.columns, F.when(best.isNotNull(), candidate).alias(pass_name)
        )

    closest = F.array_min(F.array(*PASSES[direction]))
    within_tolerance = (
        F.lit(True) if tolerance is None else closest["distance"] <= tolerance
    )
    right_cols = {
        alias: F.when(within_tolerance, closest["match"][name])
        for name, alias in aliases.items()
    }
    return left_df.select("row.*", *named(right_cols))


def with_dense_rank(
    frame: DataFrame, by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the descending dense rank of ``value`` within each group. Null values get a null rank."""
    score = F.col("score")
    scored_df = frame.select(
        *_group_sort_keys(by), F.col(value).alias("score"), F.struct("*").alias("row")
    )
    partitioned_df = in_stretches(scored_df, [*GROUP, score.desc()])

    aggregates = {
        "scores": F.count_distinct(score),
        "top": F.max(score),
        "bottom": F.min(score),
    }
    stats_df = (
        partitioned_df.dropna(subset="score")
        .groupBy("stretch", *GROUP)
        .agg(*named(aggregates))
    )
    window = Window.partitionBy(*GROUP).orderBy("stretch")
    stats_df = stats_df.withColumn(
        "continues_tie", F.col("top") == F.lag("bottom").over(window)
    )
    offset = (
        F.sum("scores").over(window)
        - F.col("scores")
        - F.count_if("continues_tie").over(window)
    )
    # Only a partition's first group can have rows in earlier partitions, which bounds the broadcast size.
    offsets_df = saved(
        stats_df.select("stretch", *GROUP, offset.alias("greater")).filter(
            F.col("greater") > 0
        )
    )

    local_rank = F.dense_rank().over(
        Window.partitionBy("stretch", *GROUP).orderBy(score.desc())
    )
    ranked_df = partitioned_df.withColumn("within", local_rank).join(
        F.broadcast(offsets_df), ["stretch", *GROUP], "left"
    )
    rank = F.when(
        score.isNotNull(), F.col("within") + F.coalesce("greater", F.lit(0))
    ).cast("int")
    return ranked_df.select(F.col("row").withField(name, rank).alias("row")).select(
        "row.*"
    )


def _group_sort_keys(by: Sequence[str]) -> list[Column]:
    """Return the group's sort keys, hash first so that a numeric prefix resolves most comparisons."""
    return named({"group_hash": F.xxhash64(*by), "group": F.struct(*by)})
