"""Incrementally update the stored feature table with new days and corrections, without reading it.

The table is a function of the raw history and the reports received so far. A refresh logs the new reports
and applies them to a compact summary of each series, so the cost of a new day is independent of history length.
Only series with an old correction or changed outlier fences are recomputed from their full history.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandprep import schemas
from demandprep.operators import cleaning, features, revisions
from demandprep.operators.days import DayAxis
from demandprep.operators.histories import Histories
from demandprep.operators.joins import semi_join_series
from demandprep.operators.reports import REPORT_ORDER
from demandprep.operators.tables import conform_to_schema, get_latest_per_key, union_all
from demandprep.plans.updates import INSERTED, UPDATED
from demandprep.schemas import DAY_KEY, INT, SERIES_KEY, STRING
from demandprep.session import checkpointed, run_concurrently, saved, create_small_df
from demandprep.settings import CleanSettings
from demandprep.sources.formats import parquet_scan, parquet_sink
from demandprep.sources.storage import Location
from demandprep.sources.versioned import INITIAL_LOAD, VersionedTable, series_bucket

LAST_DATE_FILE = "_LAST_DATE"
# ``refresh`` is the first version of the feature table that includes the report.
REPORT_LOG_SCHEMA = StructType(
    [*schemas.CURRENT_REPORTS, *schemas.build_schema(refresh=INT)]
)
CHANGES_SCHEMA = StructType([*schemas.FEATURES, *schemas.build_schema(outcome=STRING)])


@dataclass(frozen=True)
class IncrementalFeatureTable:
    """A feature table and its report log. The history, prices and settings must not change after `load`.

    Each table version stores its summaries in ``summaries/v<number>``; only the latest are read back.
    """

    folder: Location
    raw: Histories
    prices: DataFrame
    settings: CleanSettings = CleanSettings()

    @property
    def table(self) -> VersionedTable:
        """The model input, one row per series and date."""
        return VersionedTable(self.folder / "live_features", schemas.FEATURES, DAY_KEY)

    @property
    def log(self) -> VersionedTable:
        """The log of reports that were the latest for their series and date on arrival."""
        return VersionedTable(
            self.folder / "report_log", REPORT_LOG_SCHEMA, period_key="date"
        )

    def load(self) -> None:
        """Write the raw history's features and the initial refresh state; a no-op if the table exists."""
        if self.table.version() is not None:
            return
        raw = self.raw
        prices = self.prices
        settings = self.settings
        refresh_days = raw.days.between(
            revisions.get_summary_days(raw.days, settings).first, date.max
        )
        recent_prices = prices.filter(
            F.col("wm_yr_wk") >= min(day.week for day in refresh_days)
        )
        summaries = revisions.build_initial_summaries(raw, prices, settings)
        run_concurrently(
            self.folder.spark,
            lambda: parquet_sink(
                conform_to_schema(recent_prices, schemas.PRICES), self._recent_prices
            ),
            lambda: self._store_summaries(summaries, INITIAL_LOAD, raw.days.last),
        )
        cleaned = cleaning.clean_histories(raw, prices, settings)
        sorted_histories = cleaned.transform(
            lambda df: df.sortWithinPartitions(series_bucket())
        )
        self.table.load(
            features.build_features_from_histories(sorted_histories), gather=False
        )

    def refresh(self, current_reports: DataFrame) -> DataFrame:
        """Merge the current reports with earlier ones, and return the upserted feature rows.

        Duplicate or stale reports cost only a lookup. The table is committed last, so a refresh that
        fails before the commit is completed by the next one.
        """
        spark = self.folder.spark
        version = self.table.next_version()
        self._log_news(checkpointed(current_reports), version)
        pending = self.log.read().filter(F.col("refresh") >= version)
        (last_reported,) = pending.agg(F.max("date")).first()
        if last_reported is None:
            return create_small_df(spark, [], CHANGES_SCHEMA)

        summaries = self._summaries(version - 1)
        stored_last = summaries.days.last
        days = self._days_until(max(stored_last, last_reported))
        new_reports = checkpointed(
            get_latest_per_key(
                pending.filter(days.holds(F.col("date"))), DAY_KEY, REPORT_ORDER
            )
        )
        prices = parquet_scan(spark, self._recent_prices, schemas.PRICES)
        revised_summaries = revisions.revise_summaries(
            summaries, new_reports, days.last, prices, self.settings
        )
        revised_summaries = revised_summaries.transform(saved)
        revised = [revised_summaries.transform(lambda df: df.filter("is_exact"))]
        series_to_recompute = revised_summaries.frame.filter(~F.col("is_exact")).select(
            *SERIES_KEY
        )
        if not series_to_recompute.isEmpty():
            revised.append(
                self._revise_whole(series_to_recompute, days, stored_last, version)
            )

        outcome = F.when(F.col("date") > stored_last, INSERTED).otherwise(UPDATED)
        next_summaries = union_all(
            revisions.build_next_summaries(part, self.settings) for part in revised
        )
        changes, _ = run_concurrently(
            spark,
            lambda: saved(
                union_all(map(revisions.changed_rows, revised)).withColumn(
                    "outcome", outcome
                )
            ),
            lambda: self._store_summaries(next_summaries, version, days.last),
        )
        self.table.commit(changes, version)
        return changes

    def _log_news(self, current_reports: DataFrame, version: int) -> None:
        incoming = current_reports.withColumns(
            {"refresh": F.lit(version), "is_logged": F.lit(False)}
        )
        logged = self.log.lookup(current_reports.select(*DAY_KEY)).withColumn(
            "is_logged", F.lit(True)
        )
        latest = get_latest_per_key(
            incoming.unionByName(logged), DAY_KEY, [*REPORT_ORDER, "is_logged"]
        )
        new_reports = checkpointed(latest.filter(~F.col("is_logged")))
        if not new_reports.isEmpty():
            self.log.commit(new_reports)

    def _revise_whole(
        self, series_keys: DataFrame, days: DayAxis, stored_last: date, version: int
    ) -> Histories:
        report = F.struct(*REPORT_ORDER, "sales")
        previous_report = F.max(F.when(F.col("refresh") < version, report)).alias(
            "before"
        )
        reports = (
            self.log.lookup(series_keys)
            .groupBy(*DAY_KEY)
            .agg(previous_report, F.max(report).alias("after"))
        )
        raw = self.raw.transform(lambda df: semi_join_series(df, series_keys)).over(
            days
        )
        prices = semi_join_series(self.prices, series_keys)
        return revisions.revise_histories(
            raw, reports, stored_last, prices, self.settings
        ).transform(saved)

    def _summaries(self, version: int) -> Histories:
        location = self.folder / "summaries" / f"v{version}"
        days = self._days_until(
            date.fromisoformat((location / LAST_DATE_FILE).read_text())
        )
        summaries_df = parquet_scan(
            location.spark, location.path, StructType.fromDDL(revisions.SUMMARY)
        )
        return replace(
            self.raw,
            frame=summaries_df,
            days=revisions.get_summary_days(days, self.settings),
        )

    def _store_summaries(
        self, summaries: DataFrame, version: int, last_date: date
    ) -> None:
        location = self.folder / "summaries" / f"v{version}"
        parquet_sink(summaries, location.path)
        (location / LAST_DATE_FILE).write_text(last_date.isoformat())

    def _days_until(self, last_date: date) -> DayAxis:
        return self.raw.days.between(self.raw.days.first, last_date)

    @property
    def _recent_prices(self) -> str:
        return (self.folder / "recent_prices").path
