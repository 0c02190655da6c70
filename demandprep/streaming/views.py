"""Streaming jobs that incrementally maintain materialized views over the current sales reports.

A correction must replace the contribution of the previous report, so each job stores the current report
for every series and day and recomputes the groups affected by each micro-batch. Keeping the latest
report is idempotent under duplicate delivery, so these jobs need no separate streaming state.

On its first run, a job also persists the sales history it needs. After that, it looks up only the
series present in each micro-batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from demandprep.functions.calendar import quarter_index
from demandprep.functions.numeric import total
from demandprep.operators import features, profiling, reports
from demandprep.operators.days import DayAxis
from demandprep.operators.histories import SALES, Histories
from demandprep.operators.joins import distinct_series, join_series
from demandprep.operators.tables import get_latest_per_key, union_with_label
from demandprep.schemas import (
    BIGINT,
    CURRENT_REPORTS,
    DATE,
    DAY_KEY,
    DOUBLE,
    FEATURES,
    INT,
    PROFILE,
    SERIES_KEY,
    STRING,
    build_schema,
)
from demandprep.session import checkpointed
from demandprep.settings import LAGS, LOOKBACK_DAYS, ROLLING_WINDOWS
from demandprep.sources.inputs import RawInputs
from demandprep.sources.storage import Location
from demandprep.sources.versioned import VersionedTable
from demandprep.streaming.jobs import StreamJob

STORE_TOTALS = build_schema(
    store_id=STRING,
    date=DATE,
    series_reported=BIGINT,
    zero_series=BIGINT,
    null_series=BIGINT,
    series_silent=BIGINT,
    units=DOUBLE,
)
STATISTICS = [
    "total_days",
    "mean_sales",
    "std_sales",
    "zero_ratio",
    "missing_ratio",
    "demand_type",
]
MOMENTS = build_schema(
    quarter=INT,
    days=BIGINT,
    zeros=BIGINT,
    observed=BIGINT,
    units=DOUBLE,
    variance=DOUBLE,
)
SERIES_STATS = StructType(
    [
        *(PROFILE[name] for name in (*SERIES_KEY, *STATISTICS)),
        *build_schema(moments=ArrayType(MOMENTS)),
    ]
)
SERIES_QUARTER = [*SERIES_KEY, "quarter"]
LAG_FEATURES = StructType(
    [FEATURES[name] for name in (*DAY_KEY, "sales", *ROLLING_WINDOWS, *LAGS)]
)


def store_daily_totals(
    report_stream: DataFrame, inputs: RawInputs, job_dir: Location
) -> StreamJob:
    """Maintain units sold, zero-sales counts and reporting completeness per store and date."""
    series_table = _write_table_once(
        inputs.sales.series().select(*SERIES_KEY), job_dir / "series"
    )
    series_counts = (
        series_table.read().groupBy("store_id").agg(F.count("*").alias("series"))
    )
    stores = _write_table_once(series_counts, job_dir / "stores").read()
    days = DayAxis.of(inputs.calendar)

    def compute_totals(current_reports: DataFrame) -> DataFrame:
        totals = current_reports.groupBy("store_id", "date").agg(
            F.count("*").alias("series_reported"),
            F.count_if(F.col("sales") == 0).alias("zero_series"),
            F.count_if(F.isnull("sales")).alias("null_series"),
            total("sales").alias("units"),
        )
        unreported_count = F.col("series") - F.col("series_reported")
        return totals.join(stores.hint("merge"), "store_id").withColumn(
            "series_silent", unreported_count
        )

    view = VersionedTable(job_dir / "store_totals", STORE_TOTALS, ["store_id", "date"])
    return _build_incremental_view_job(
        view, view.keys, compute_totals, report_stream, series_table, days, job_dir
    )


def series_stats(
    report_stream: DataFrame, inputs: RawInputs, job_dir: Location
) -> StreamJob:
    """Maintain each series' mean, standard deviation and demand type over its history and reported days.

    Both the ``moments`` and the history of a series are stored by quarter, so a micro-batch reads and
    re-aggregates only the quarters it has reports for, regardless of history length.
    """
    history, days = inputs.histories(), inputs.days
    quarter_sales = F.slice(SALES, F.col("day_no") + 1, "days").alias(SALES)
    quarters = history.by_period(days.quarters()).withColumnRenamed("key", "quarter")
    history_table = _write_table_once(
        quarters.select(*SERIES_QUARTER, "day_no", quarter_sales),
        job_dir / "cells",
        "quarter",
    )
    series_table = _write_table_once(
        inputs.sales.series().select(*SERIES_KEY), job_dir / "series"
    )

    def explode_to_daily(quarterly_df: DataFrame) -> DataFrame:
        exploded = quarterly_df.select(
            "*", F.posexplode_outer(SALES).alias("offset", "sales")
        )
        date = days.date_at(F.col("day_no") + F.col("offset"))
        return exploded.select(*SERIES_QUARTER, date.alias("date"), "sales")

    view = VersionedTable(job_dir / "series_stats", SERIES_STATS, SERIES_KEY)
    view.load(
        profiling.with_pooled_statistics(
            profiling.quarterly_moments(explode_to_daily(history_table.read()))
        )
    )

    def compute_statistics(current_reports: DataFrame) -> DataFrame:
        daily_history = explode_to_daily(
            history_table.lookup(current_reports.select(*SERIES_QUARTER).distinct())
        )
        combined = union_with_label(
            "is_report",
            {
                False: daily_history,
                True: current_reports.select(*daily_history.columns),
            },
        )
        deduplicated = get_latest_per_key(
            combined.repartition(*SERIES_KEY), DAY_KEY, ["is_report"]
        )
        recomputed = profiling.quarterly_moments(deduplicated).withColumnRenamed(
            "moments", "recounted"
        )
        unchanged_moments = F.filter(
            "moments",
            lambda moment: ~F.array_contains("recounted.quarter", moment["quarter"]),
        )
        joined = join_series(
            recomputed, view.lookup(distinct_series(current_reports)), "inner"
        )
        updated = joined.withColumn(
            "moments", F.sort_array(F.concat(unchanged_moments, "recounted"))
        )
        return profiling.with_pooled_statistics(updated)

    return _build_incremental_view_job(
        view,
        SERIES_QUARTER,
        compute_statistics,
        report_stream,
        series_table,
        days,
        job_dir,
    )


def lag_features(
    report_stream: DataFrame, inputs: RawInputs, job_dir: Location
) -> StreamJob:
    """Maintain lag and rolling-mean features for every reported day not covered by the history."""
    history_days = inputs.days
    calendar = inputs.days.whole_calendar()
    first_gap = min(history_days.skipped, default=history_days.last + timedelta(1))
    first_new_date = (
        calendar.first if calendar.first < history_days.first else first_gap
    )
    feature_days = calendar.between(
        first_new_date - timedelta(LOOKBACK_DAYS), calendar.last
    )
    recent_days = history_days.between(
        max(history_days.first, feature_days.first), history_days.last
    )
    history = Histories.of(inputs.sales, recent_days)
    series_table = _write_table_once(
        history.frame.select(*SERIES_KEY, SALES), job_dir / "series"
    )

    def compute_features(current_reports: DataFrame) -> DataFrame:
        daily_df = _load_corrected_histories(
            history, series_table, feature_days, current_reports
        ).daily(since=first_new_date)
        is_new = ~history_days.holds(F.col("date")) & F.isnotnull("report")
        return daily_df.filter(is_new).withColumns(features.history_features())

    view = VersionedTable(job_dir / "lag_features", LAG_FEATURES, DAY_KEY)
    return _build_incremental_view_job(
        view,
        SERIES_KEY,
        compute_features,
        report_stream,
        series_table,
        history_days,
        job_dir,
    )


def _write_table_once(
    df: DataFrame, location: Location, period_key: str | None = None
) -> VersionedTable:
    table = VersionedTable(location, df.schema, period_key=period_key)
    table.load(df)
    return table


def _load_corrected_histories(
    history: Histories,
    series_table: VersionedTable,
    days: DayAxis,
    current_reports: DataFrame,
) -> Histories:
    """Load the stored histories of the reported series over ``days`` and apply their current reports."""
    stored_history = replace(
        history, frame=series_table.lookup(distinct_series(current_reports))
    )
    return reports.with_reports(stored_history.over(days), current_reports)


def _build_incremental_view_job(
    view: VersionedTable,
    group_keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    report_stream: DataFrame,
    series_table: VersionedTable,
    days: DayAxis,
    job_dir: Location,
) -> StreamJob:
    """Build a job that applies ``transform`` to all current reports of the affected groups and upserts the result."""
    period_key = next(
        (name for name in ("date", "quarter") if name in group_keys), None
    )
    derived_columns = (
        {"quarter": quarter_index(F.col("date"))} if period_key == "quarter" else {}
    )
    schema = StructType(
        [*CURRENT_REPORTS, *build_schema(**dict.fromkeys(derived_columns, INT))]
    )
    reports_table = VersionedTable(
        job_dir / "current_reports", schema, DAY_KEY, period_key
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        latest = checkpointed(
            reports.get_latest_reports(batch, days).withColumns(derived_columns)
        )
        incoming = join_series(
            latest, series_table.lookup(distinct_series(latest)), "left_semi"
        )
        stored = reports_table.lookup(latest.select(*group_keys).distinct())
        combined = union_with_label("is_stored", {False: incoming, True: stored})
        affected_reports = checkpointed(
            get_latest_per_key(combined, DAY_KEY, [*reports.REPORT_ORDER, "is_stored"])
        )
        reports_table.commit(affected_reports.filter(~F.col("is_stored")), version)
        view.commit(transform(affected_reports), version)

    stream = report_stream.select(
        *reports.REPORT_ORDER, *reports.REPORT_DAY_KEY, "sales"
    )
    return StreamJob(job_dir, stream, process_batch, view)
