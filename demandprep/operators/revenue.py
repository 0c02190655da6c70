"""Compute point-in-time revenue for each report and estimate revenue lost to stockouts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandprep.functions import arrays
from demandprep.functions.calendar import inclusive_days
from demandprep.functions.numeric import pct_lift
from demandprep.operators.days import DayAxis
from demandprep.operators.diagnostics import LONG_ZERO_RUN_DAYS
from demandprep.operators.histories import SALES, Histories
from demandprep.operators.intervals import interval_join, with_overlap_flag
from demandprep.operators.joins import join_calendar, join_series
from demandprep.operators.ordered import asof_join
from demandprep.operators.prices import join_weeks, weekly_prices
from demandprep.operators.reports import (
    REPORT_ORDER,
    REPORT_DAY_KEY,
    join_reports_to_series,
)
from demandprep.operators.tables import filter_positive, record
from demandprep.schemas import DAY_KEY, SERIES_KEY
from demandprep.session import saved
from demandprep.sources.received import LINE_ORDER

PRIOR_DAYS = 28
# Prices are listed weekly, so a shelf price can change up to this many days before or after its listed date.
REPRICING_DAYS = 7
REPORT_COLUMNS = ["report_id", *DAY_KEY, "reported_at", "sales"]


def join_report_prices(
    feed: DataFrame,
    series: DataFrame,
    days: DayAxis,
    listed_df: DataFrame,
    delivered_df: DataFrame,
) -> DataFrame:
    """Return each distinct valid report with its price as of the report time and its final price.

    Prices in ``listed_df`` are known from the start, and price file lines in ``delivered_df`` from their
    ``received_at``. Only positive prices count. A report uses the latest known week up to and including its own.
    Within that week the latest delivered line wins, falling back to the listed price, which has no ``file_id``.

    The week is chosen from one row per series, whose size the calendar bounds. An as-of join then finds the line.
    """
    calendar = days.whole_calendar()
    lines_df = join_weeks(filter_positive(delivered_df, "sell_price"), calendar)
    lines_df = saved(
        lines_df.select(
            *SERIES_KEY, "week_no", *LINE_ORDER, F.col("sell_price").alias("line_price")
        )
    )
    price_weeks_df = join_series(
        series.select(*SERIES_KEY), _aggregate_listed_prices(listed_df, calendar)
    )
    price_weeks_df = join_series(price_weeks_df, _aggregate_delivered_prices(lines_df))

    reports_df = feed.select(*REPORT_ORDER, *REPORT_DAY_KEY, "sales")
    dated_df = join_weeks(
        join_calendar(reports_df, calendar, "date", "wm_yr_wk", how="inner"), calendar
    )
    dated_df = saved(
        dated_df.select(*REPORT_COLUMNS, F.col("week_no").alias("own_week")).distinct()
    )

    def get_latest_week(as_of: Column | None) -> Column:
        """Return the latest known week's price struct. Structs compare by week, then prefer delivered prices."""

        def is_eligible(week: Column) -> Column:
            is_received = F.lit(True) if as_of is None else week["first_known"] <= as_of
            return is_received & (week["price"]["week_no"] <= F.col("own_week"))

        latest_delivered = F.array_max(
            F.filter("delivered_weeks", is_eligible)["price"]
        )
        week_no = F.get("listed_week", "own_week")
        listed_price = record(
            week_no=week_no, is_delivered=False, final=F.get("weekly_prices", week_no)
        )
        return F.greatest(listed_price, latest_delivered)

    resolved_df = join_reports_to_series(dated_df, price_weeks_df, "inner").withColumns(
        {
            "week_no": get_latest_week(F.col("reported_at"))["week_no"],
            "final_price": get_latest_week(None)["final"],
        }
    )
    fallback_price = F.get("weekly_prices", "week_no").alias("listed_price")
    left_df = saved(
        resolved_df.select(*REPORT_COLUMNS, "week_no", "final_price", fallback_price)
    )
    priced_df = asof_join(
        left_df,
        lines_df,
        [*SERIES_KEY, "week_no"],
        "reported_at",
        "received_at",
        ties=LINE_ORDER,
    )
    price = F.coalesce("line_price", "listed_price")
    week_ids = arrays.array_literal([week.key for week in calendar.weeks()], "long")
    return priced_df.select(
        *REPORT_COLUMNS,
        F.get(week_ids, "week_no").alias("price_week"),
        price.alias("sell_price"),
        "file_id",
        (F.col("sales") * price).alias("revenue"),
        "final_price",
    )


def build_price_intervals(prices: DataFrame, days: DayAxis) -> DataFrame:
    """Return each series' maximal intervals of constant positive price, ``spell_start`` to ``spell_end``."""
    week_starts = arrays.array_literal(
        [*(week.day_no for week in days.weeks()), len(days)], "int"
    )
    runs = arrays.run_length_encode(
        F.col("weekly_prices"), lambda previous, price: ~price.eqNullSafe(previous)
    )
    priced_runs = F.filter(runs, lambda run: run["value"].isNotNull())
    return (
        weekly_prices(filter_positive(prices, "sell_price"), days)
        .select(*SERIES_KEY, F.inline(priced_runs))
        .select(
            *SERIES_KEY,
            days.date_at(F.get(week_starts, "start")).alias("spell_start"),
            days.date_at(
                F.get(week_starts, F.col("start") + F.col("length")) - 1
            ).alias("spell_end"),
            F.col("value").alias("sell_price"),
        )
    )


def find_zero_runs(
    raw: Histories, min_days: int = LONG_ZERO_RUN_DAYS, prior_days: int = PRIOR_DAYS
) -> DataFrame:
    """Return zero-sales runs of at least ``min_days``, ``run_start`` to ``run_end``, with their ``prior_mean``."""
    is_zero = F.transform(SALES, lambda sales: sales.eqNullSafe(0))
    runs = arrays.run_length_encode(
        is_zero, lambda previous, current: ~current.eqNullSafe(previous)
    )
    long_runs = F.filter(runs, lambda run: run["value"] & (run["length"] >= min_days))

    def summarize_run(sales: Column, run: Column) -> Column:
        return record(
            run_start=raw.days.date_at(run["start"]),
            run_end=raw.days.date_at(run["start"] + run["length"] - 1),
            prior_mean=arrays.partial_trailing_mean(sales, run["start"], prior_days),
        )

    summaries = arrays.let(
        F.col(SALES),
        lambda sales: F.transform(long_runs, lambda run: summarize_run(sales, run)),
    )
    return raw.frame.select(*SERIES_KEY, F.inline(summaries))


def estimate_lost_sales(
    raw: Histories, prices: DataFrame, min_days: int = LONG_ZERO_RUN_DAYS
) -> DataFrame:
    """Estimate lost revenue for each overlap between a zero-sales run and a price interval.

    Assumes that the series would have kept selling at its ``prior_mean``, floored at zero.
    """
    intervals_df = build_price_intervals(prices, raw.days.whole_calendar())
    runs_df = find_zero_runs(raw, min_days)
    run_cols = ("run_start", "run_end")
    interval_cols = ("spell_start", "spell_end")
    overlap_days = inclusive_days(
        F.greatest("run_start", "spell_start"), F.least("run_end", "spell_end")
    )
    daily_demand = F.when(F.col("prior_mean") < 0, 0.0).otherwise(F.col("prior_mean"))
    return interval_join(
        runs_df, intervals_df, SERIES_KEY, run_cols, interval_cols
    ).select(
        *(*SERIES_KEY, *run_cols, *interval_cols, "sell_price"),
        overlap_days.alias("overlap_days"),
        "prior_mean",
        (daily_demand * overlap_days * F.col("sell_price")).alias("lost_revenue"),
    )


def find_repricings(intervals_df: DataFrame) -> DataFrame:
    """Return the ``repriced_on`` date and ``change_pct`` of each price that differs from the previous one.

    Each window partition holds one series' price intervals, so it has at most one row per calendar week.
    """
    previous_price = F.lag("sell_price").over(
        Window.partitionBy(*SERIES_KEY).orderBy("spell_start")
    )
    changed_df = intervals_df.withColumn("previous", previous_price).filter(
        F.col("sell_price") != F.col("previous")
    )
    change_pct = pct_lift(F.col("sell_price"), F.col("previous"))
    return changed_df.select(
        *SERIES_KEY,
        F.col("spell_start").alias("repriced_on"),
        change_pct.alias("change_pct"),
    )


def classify_zero_runs(
    raw: Histories,
    prices: DataFrame,
    min_days: int = LONG_ZERO_RUN_DAYS,
    within_days: int = REPRICING_DAYS,
) -> DataFrame:
    """Return each zero-sales run with a ``cause`` and the repricing nearest its start, if ``within_days``.

    The first matching cause wins: ``unlisted`` if no day of the run had a positive price, ``no_demand`` if
    ``prior_mean`` is null or not positive, ``price_rise`` if the repricing is an increase, otherwise ``stock_out``.
    Only stockouts represent censored demand, which a forecast should not learn as true zeros.
    """
    intervals_df = saved(build_price_intervals(prices, raw.days.whole_calendar()))
    run_cols = ("run_start", "run_end")
    runs_df = saved(find_zero_runs(raw, min_days))
    flagged_df = with_overlap_flag(
        runs_df,
        intervals_df,
        SERIES_KEY,
        run_cols,
        ("spell_start", "spell_end"),
        "was_listed",
    )
    options = {"direction": "nearest", "tolerance": within_days}
    joined_df = asof_join(
        flagged_df,
        find_repricings(intervals_df),
        SERIES_KEY,
        "run_start",
        "repriced_on",
        **options,
    )
    cause = (
        F.when(~F.col("was_listed"), "unlisted")
        .when(F.coalesce("prior_mean", F.lit(0)) <= 0, "no_demand")
        .when(F.col("change_pct") > 0, "price_rise")
        .otherwise("stock_out")
    )
    return joined_df.select(
        *SERIES_KEY,
        *run_cols,
        "prior_mean",
        "repriced_on",
        "change_pct",
        cause.alias("cause"),
    )


def _aggregate_listed_prices(prices: DataFrame, days: DayAxis) -> DataFrame:
    """Return each series' ``weekly_prices`` and ``listed_week``, the latest priced week as of each week."""
    priced_weeks = F.transform(
        "weekly_prices", lambda price, week_no: F.when(price.isNotNull(), week_no)
    )
    weekly_df = weekly_prices(filter_positive(prices, "sell_price"), days)
    return weekly_df.withColumn("listed_week", arrays.carry_forward(priced_weeks))


def _aggregate_delivered_prices(lines_df: DataFrame) -> DataFrame:
    """Collect each series' delivered weeks, each with its ``first_known`` time and final ``price``."""
    final_price = F.max_by("line_price", F.struct(*LINE_ORDER))
    price = record(week_no=F.col("week_no"), is_delivered=True, final=final_price)
    week = record(first_known=F.min("received_at"), price=price).alias("week")
    weeks_df = lines_df.groupBy(*SERIES_KEY, "week_no").agg(week)
    return weeks_df.groupBy(*SERIES_KEY).agg(
        F.collect_list("week").alias("delivered_weeks")
    )
