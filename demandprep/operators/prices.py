"""Align weekly shelf prices with sales histories and compute price statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandprep.functions import arrays
from demandprep.functions.numeric import pct_lift, total
from demandprep.operators.days import DayAxis
from demandprep.operators.histories import PRICES, Histories
from demandprep.operators.joins import join_series
from demandprep.operators.tables import filter_positive
from demandprep.schemas import BIGINT, INT, PRICE_KEY, SERIES_KEY, build_schema
from demandprep.session import create_small_df, get_task_count_for_rows

WEEKS_SCHEMA = build_schema(week_no=INT, wm_yr_wk=BIGINT, day_no=INT, days=INT)

# Small enough for the generated code of a single aggregation to handle efficiently.
WEEKS_PER_BLOCK = 32
# Sorting this many prices as blocks takes about 100 MB.
PRICES_PER_TASK = 4_000_000


def deduplicate_prices(
    prices: DataFrame, series_order: Column | None = None
) -> DataFrame:
    """Return one row per store, item and week, treating rows with the same key as duplicates.

    Adjacent weeks of a series are shuffled as one block, with a bitmask of the weeks present, even those with
    a null price. If ``series_order`` is given, rows are returned in that order by sorting only the blocks.
    """
    week, slot = F.col("wm_yr_wk"), F.col("slot")
    blocks_df = (
        prices.withColumn(
            "slot",
            F.coalesce(F.pmod(week, F.lit(WEEKS_PER_BLOCK)), F.lit(0)).cast("int"),
        )
        .groupBy(*SERIES_KEY, (week - slot).alias("first_week"))
        .agg(
            _aggregate_price_block(),
            F.bit_or(F.expr("shiftleft(1L, slot)")).alias("listed"),
        )
    )
    if series_order is not None:
        num_partitions = get_task_count_for_rows(
            prices.sparkSession, prices.count(), PRICES_PER_TASK
        )
        sort_keys = [series_order, *SERIES_KEY, "first_week"]
        blocks_df = blocks_df.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    return (
        blocks_df.select("*", F.posexplode_outer("block").alias("slot", "sell_price"))
        .filter(F.bit_get("listed", slot) == 1)
        .withColumn("wm_yr_wk", F.col("first_week") + slot)
        .select(*PRICE_KEY, "sell_price")
    )


def join_weeks(
    rows: DataFrame, days: DayAxis, on: str = "wm_yr_wk", how: str = "inner"
) -> DataFrame:
    """Join the week lookup: ``week_no`` on the axis, ``wm_yr_wk``, first ``day_no`` and length in ``days``."""
    weeks = [(week_no, *week) for week_no, week in enumerate(days.weeks())]
    return rows.join(
        F.broadcast(create_small_df(rows.sparkSession, weeks, WEEKS_SCHEMA)), on, how
    )


def weekly_prices(
    prices: DataFrame, days: DayAxis, tasks: int | None = None
) -> DataFrame:
    """Return one row per priced series, with a ``weekly_prices`` array indexed by week on the axis.

    Weeks are first pivoted into fixed-width blocks. This is a plain hash aggregation, so price rows are
    never sorted and duplicates are removed before the shuffle. If ``tasks`` is given, blocks are repartitioned
    by series into that many partitions, so a co-partitioned join needs no further shuffle.
    """
    blocks_df = (
        join_weeks(prices, days)
        .withColumn("slot", F.col("week_no") % WEEKS_PER_BLOCK)
        .groupBy(*SERIES_KEY, (F.col("week_no") - F.col("slot")).alias("first_week"))
        .agg(_aggregate_price_block())
    )
    if tasks:
        blocks_df = blocks_df.repartition(tasks, *SERIES_KEY)
    blocks_by_first_week = F.map_from_entries(
        F.collect_list(F.struct("first_week", "block"))
    )
    series_df = blocks_df.groupBy(*SERIES_KEY).agg(blocks_by_first_week.alias("blocks"))
    ordered_blocks = F.transform(
        F.sequence(F.lit(0), F.lit(len(days.weeks())), F.lit(WEEKS_PER_BLOCK)),
        lambda week: F.coalesce(
            F.try_element_at("blocks", week), arrays.nulls(WEEKS_PER_BLOCK)
        ),
    )
    return series_df.select(
        *SERIES_KEY, F.flatten(ordered_blocks).alias("weekly_prices")
    )


def with_prices(
    histories: Histories, prices: DataFrame, *, carry_forward: bool
) -> Histories:
    """Add ``sell_price_by_day``.

    A price applies to the days of its own week, or is forward-filled to the next price if ``carry_forward``.
    Days before a series' first price stay null either way, which prevents leakage of future prices.
    """
    week_lengths = arrays.array_literal(
        [week.days for week in histories.days.weeks()], "int"
    )
    weekly = F.col("weekly_prices")
    daily_prices = arrays.let(
        arrays.carry_forward(weekly) if carry_forward else weekly,
        lambda values: F.flatten(
            F.transform(
                week_lengths, lambda days, i: F.array_repeat(F.get(values, i), days)
            )
        ),
    )
    weekly_df = weekly_prices(prices, histories.days, histories.tasks)
    priced = histories.spread().transform(lambda df: join_series(df, weekly_df))
    return priced.transform(
        lambda df: df.withColumn(PRICES, daily_prices).drop("weekly_prices")
    )


def join_prices(
    rows: DataFrame, prices: DataFrame, days: DayAxis, tasks: int | None = None
) -> DataFrame:
    """Add the raw ``sell_price`` for each daily row's store, item and ``wm_yr_wk``.

    The join key is the series rather than the week, so the join shares its shuffle with per-series windows.
    Rows already partitioned by series into ``tasks`` partitions are not shuffled again.
    """
    priced_df = join_series(
        join_weeks(rows, days, how="left"), weekly_prices(prices, days, tasks)
    )
    return priced_df.select(
        *rows.columns, F.get("weekly_prices", "week_no").alias("sell_price")
    )


def get_first_price_dates(prices: DataFrame, days: DayAxis) -> DataFrame:
    """Return the ``first_priced_date`` of each series that has a price on the axis."""
    priced_df = join_weeks(prices.dropna(subset=["sell_price"]), days)
    return priced_df.groupBy(*SERIES_KEY).agg(
        days.date_at(F.min("day_no")).alias("first_priced_date")
    )


def price_trend(rows: DataFrame, by: str = "date") -> DataFrame:
    """Return the number of priced series and their unweighted mean price for each date or week with a price."""
    grouped = rows.dropna(subset=["sell_price"]).groupBy(by)
    return grouped.agg(
        F.count("*").alias("priced_series"), F.avg("sell_price").alias("mean_price")
    )


def compute_series_price_trend(
    prices: DataFrame, series: DataFrame, days: DayAxis
) -> DataFrame:
    """Compute the daily `price_trend` of the given series from weekly prices alone.

    Prices are constant within a week, so the aggregation runs per week and sales are not read.
    """
    matched_df = join_series(
        weekly_prices(prices, days), series.select(*SERIES_KEY), "left_semi"
    )
    exploded_df = matched_df.select(
        F.posexplode_outer("weekly_prices").alias("week_no", "sell_price")
    )
    trend_df = price_trend(exploded_df, "week_no")
    day_nos = F.sequence("day_no", F.col("day_no") + F.col("days") - 1)
    dates = F.explode(F.transform(day_nos, days.date_at))
    return join_weeks(trend_df, days, "week_no").select(
        dates.alias("date"), *trend_df.columns[1:]
    )


def compute_price_coverage(histories: Histories) -> DataFrame:
    """Summarize raw price coverage per series: priced, leading and forward-filled days, and unpriced sales."""
    has_price = F.col("sell_price").isNotNull()
    is_unpriced_sale = ~has_price & (F.col("sales") > 0)
    first_priced_day = F.min(F.when(has_price, F.col("day_no")))
    leading_days = F.coalesce(first_priced_day, F.count("*"))
    return (
        histories.daily()
        .groupBy(*SERIES_KEY)
        .agg(
            histories.days.date_at(first_priced_day).alias("first_priced_date"),
            F.count_if(has_price).alias("priced_days"),
            leading_days.alias("leading_days"),
            (F.count_if(~has_price) - leading_days).alias("carried_days"),
            F.count_if(is_unpriced_sale).alias("unpriced_selling_days"),
            total(F.when(is_unpriced_sale, F.col("sales"))).alias("unpriced_units"),
        )
    )


def find_price_changes(prices: DataFrame) -> DataFrame:
    """Return every positive price that differs from the series' previous one.

    Prices are deduplicated first, so the window holds at most one row per series and week.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("wm_yr_wk")
    lagged_df = deduplicate_prices(filter_positive(prices, "sell_price")).select(
        *PRICE_KEY,
        F.lag("wm_yr_wk").over(window).alias("previous_week"),
        "sell_price",
        F.lag("sell_price").over(window).alias("previous_price"),
    )
    new_price = F.col("sell_price")
    old_price = F.col("previous_price")
    return lagged_df.filter(new_price != old_price).withColumn(
        "change_pct", pct_lift(new_price, old_price)
    )


def _aggregate_price_block() -> Column:
    """Return an aggregate expression for ``block``, an array holding the price of each ``slot``."""
    slot_exprs = (
        f"max(IF(slot = {slot}, sell_price, NULL))" for slot in range(WEEKS_PER_BLOCK)
    )
    return F.expr(f"array({', '.join(slot_exprs)})").alias("block")
