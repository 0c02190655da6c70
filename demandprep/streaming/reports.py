"""Streaming jobs for individual store reports: validation, outlier alerts, latest sales and lateness metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandprep.functions.calendar import utc_date
from demandprep.operators import diagnostics, reports
from demandprep.operators.days import DayAxis
from demandprep.operators.joins import join_calendar, join_series, semi_join_series
from demandprep.operators.prices import weekly_prices
from demandprep.operators.reports import REPORT_ORDER, REPORT_DAY_KEY
from demandprep.operators.tables import get_latest_per_key
from demandprep.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    SERIES_KEY,
    STRING,
    TIMESTAMP,
    TINYINT,
    build_schema,
)
from demandprep.session import checkpointed
from demandprep.settings import FeedSettings
from demandprep.sources.inputs import RawInputs
from demandprep.sources.storage import Location
from demandprep.sources.versioned import VersionedTable
from demandprep.streaming.event_time import build_deduplicated_job
from demandprep.streaming.jobs import StreamJob

# Sales are normally reported the next day; gap filling covers up to three days.
NORMAL_DELAY_DAYS = 1
MAX_GAP_FILL_DELAY_DAYS = 3

ENRICHED_REPORTS = build_schema(
    report_id=BIGINT,
    item_id=STRING,
    store_id=STRING,
    d=STRING,
    sales=DOUBLE,
    status=STRING,
    date=DATE,
    day_of_week=TINYINT,
    is_weekend=TINYINT,
    is_holiday=TINYINT,
    snap=TINYINT,
    sell_price=DOUBLE,
)
ALERTS = build_schema(
    report_id=BIGINT,
    item_id=STRING,
    store_id=STRING,
    date=DATE,
    reported_at=TIMESTAMP,
    sales=DOUBLE,
    upper_fence=DOUBLE,
    excess=DOUBLE,
)
LATEST_SALES = build_schema(
    item_id=STRING,
    store_id=STRING,
    d=STRING,
    report_id=BIGINT,
    reported_at=TIMESTAMP,
    sales=DOUBLE,
    note=STRING,
    report_count=BIGINT,
)
LATENESS = build_schema(
    store_id=STRING,
    report_date=DATE,
    reports=BIGINT,
    late_reports=BIGINT,
    very_late_reports=BIGINT,
    mean_delay_days=DOUBLE,
    max_delay_days=INT,
    total_delay_days=BIGINT,
)


def get_report_quarantine_table(folder: Location) -> VersionedTable:
    """Return the table of reports quarantined by `enrich_feed`."""
    return VersionedTable(folder / "quarantine", ENRICHED_REPORTS)


def enrich_feed(
    feed: DataFrame,
    inputs: RawInputs,
    folder: Location,
    settings: FeedSettings = FeedSettings(),
) -> StreamJob:
    """Append valid reports enriched with calendar flags and prices, and quarantine invalid ones.

    Series and prices are snapshotted when the job starts.
    """
    days = DayAxis.of(inputs.calendar)
    states_df = inputs.sales.series().select(*SERIES_KEY, "state_id")
    series_df = checkpointed(join_series(states_df, weekly_prices(inputs.prices, days)))
    valid_table = VersionedTable(folder / "reports", ENRICHED_REPORTS)
    quarantine_table = get_report_quarantine_table(folder)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        batch_series_df = checkpointed(semi_join_series(series_df, batch_df))
        enriched_df = checkpointed(
            reports.enrich_reports(batch_df, batch_series_df, days)
        )
        is_valid = F.col("status") == reports.STATUS_OK
        valid_table.commit(enriched_df.filter(is_valid), version)
        quarantine_table.commit(enriched_df.filter(~is_valid), version)

    reports_df = feed.select(*REPORT_ORDER, *REPORT_DAY_KEY, "sales")
    return build_deduplicated_job(
        reports_df,
        folder,
        process_batch,
        [valid_table, quarantine_table],
        settings.late_after,
    )


def outlier_alerts(
    feed: DataFrame,
    inputs: RawInputs,
    folder: Location,
    settings: FeedSettings = FeedSettings(),
) -> StreamJob:
    """Append an alert for each valid report whose sales exceed the upper outlier fence of its series' history."""
    fences_df = diagnostics.compute_outlier_fences(inputs.histories()).select(
        *SERIES_KEY, "upper_fence"
    )
    fences_df = checkpointed(fences_df)
    alerts_table = VersionedTable(folder / "alerts", ALERTS)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        dated_df = join_calendar(
            batch_df, inputs.days.whole_calendar(), "date", how="inner"
        )
        sales = F.col("sales")
        upper_fence = F.col("upper_fence")
        batch_fences_df = checkpointed(semi_join_series(fences_df, batch_df))
        outliers_df = reports.join_reports_to_series(
            dated_df, batch_fences_df, "inner"
        ).filter(sales > upper_fence)
        alerts_table.commit(
            outliers_df.withColumn("excess", sales - upper_fence), version
        )

    # Upper fences are always positive, so only reports with positive sales need deduplication state.
    candidates_df = feed.filter(F.col("sales") > 0).select(
        *REPORT_ORDER, *REPORT_DAY_KEY, "sales"
    )
    return build_deduplicated_job(
        candidates_df, folder, process_batch, [alerts_table], settings.late_after
    )


def latest_sales(
    feed: DataFrame, folder: Location, settings: FeedSettings = FeedSettings()
) -> StreamJob:
    """Maintain the latest report and the report count for each series and day label."""
    table = VersionedTable(
        folder / "latest_sales", LATEST_SALES, REPORT_DAY_KEY, period_key="d"
    )

    def get_latest_reports(df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            df, REPORT_DAY_KEY, REPORT_ORDER, summed=["report_count"]
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        table.accumulate(
            batch_df.withColumn("report_count", F.lit(1)), get_latest_reports, version
        )

    reports_df = feed.dropna(subset=REPORT_DAY_KEY).select(
        *REPORT_ORDER, *REPORT_DAY_KEY, "sales", "note"
    )
    return build_deduplicated_job(
        reports_df, folder, process_batch, [table], settings.late_after
    )


def report_lateness(
    feed: DataFrame,
    calendar: DataFrame,
    folder: Location,
    settings: FeedSettings = FeedSettings(),
) -> StreamJob:
    """Aggregate the delay between sales date and report date, per store and report date."""
    days = DayAxis.of(calendar)
    table = VersionedTable(folder / "lateness", LATENESS, ["store_id", "report_date"])
    report_date = utc_date(F.col("reported_at"))
    delay_days = F.datediff(report_date, "date")
    additive_metrics = {
        "reports": F.lit(1),
        "late_reports": (delay_days > NORMAL_DELAY_DAYS).cast("int"),
        "very_late_reports": (delay_days > MAX_GAP_FILL_DELAY_DAYS).cast("int"),
        "total_delay_days": delay_days,
    }

    def aggregate_lateness(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.keys).agg(
            *(F.sum(name).alias(name) for name in additive_metrics),
            F.max("max_delay_days").alias("max_delay_days"),
            (F.sum("total_delay_days") / F.sum("reports")).alias("mean_delay_days"),
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        dated_df = join_calendar(batch_df, days, "date", how="inner")
        metrics_df = dated_df.withColumns(
            additive_metrics
            | {"report_date": report_date, "max_delay_days": delay_days}
        )
        table.accumulate(metrics_df, aggregate_lateness, version)

    reports_df = feed.dropna(subset=["store_id", "d"]).select(
        *REPORT_ORDER, "store_id", "d"
    )
    return build_deduplicated_job(
        reports_df, folder, process_batch, [table], settings.late_after
    )
