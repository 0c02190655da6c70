"""Load received CSV files into typed tables and quarantine invalid records."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandprep.operators.days import DayAxis
from demandprep.operators.joins import join_calendar
from demandprep.operators.tables import conform_to_schema, union_with_label
from demandprep.schemas import DAY_KEY, SERIES_KEY
from demandprep.session import run_concurrently, get_task_count_for_rows
from demandprep.sources.formats import write_and_reload
from demandprep.sources.received import LINE_ORDER, FileKind
from demandprep.sources.storage import Location

# Each series is pre-aggregated in this many salt buckets, so that a hot series is spread across tasks.
SERIES_SALT_BUCKETS = 64

log = logging.getLogger(__name__)


def load_files(kind: FileKind, files: DataFrame, folder: Location) -> DataFrame:
    """Write the accepted rows and rejected lines of received files, and return the accepted rows."""
    accepted, rejected = kind.accepted_and_rejected(files)
    loaded_df, _ = run_concurrently(
        folder.spark,
        lambda: write_and_reload(
            conform_to_schema(accepted, kind.schema), (folder / kind.name).path
        ),
        lambda: quarantine_lines(kind, rejected, folder),
    )
    return loaded_df


def quarantine_lines(
    kind: FileKind, rejected: DataFrame, folder: Location
) -> DataFrame:
    """Write and return the rejected lines, with their rejection reason and original text."""
    return write_and_reload(rejected, (folder / "rejected_lines" / kind.name).path)


def get_latest_received_sales(
    sources: Sequence[tuple[FileKind, DataFrame]], days: DayAxis, folder: Location
) -> DataFrame:
    """Deduplicate possibly overlapping tables of sales files to one row per series and delivered ``date``.

    The latest line for a day is kept, even if its value is null. Ties on arrival time are broken in favor of
    the later table, then the higher file id. Each series gets its latest non-null ``state_id``.
    Nothing is dropped silently: invalid lines are written to ``rejected_lines``, and cells for days missing
    from the calendar to ``undated_cells``.
    """

    def validate_and_quarantine(kind: FileKind, files: DataFrame) -> DataFrame:
        accepted, rejected = kind.accepted_and_rejected(files)
        quarantine_lines(kind, rejected, folder)
        return accepted.withColumn("source_table", F.lit(kind.name))

    accepted_dfs = run_concurrently(
        folder.spark, *(partial(validate_and_quarantine, *source) for source in sources)
    )
    cells = join_calendar(
        union_with_label("table_no", dict(enumerate(accepted_dfs))), days, "date"
    )
    undated = write_and_reload(
        cells.filter(F.isnull("date")).drop("table_no", "date"),
        (folder / "undated_cells").path,
    )
    if count := undated.count():
        log.warning(
            "%d cells are on days that the calendar lacks; see %s/undated_cells",
            count,
            folder.path,
        )

    order_cols = [LINE_ORDER[0], "table_no", *LINE_ORDER[1:]]
    non_null_state = F.when(F.isnotnull("state_id"), F.struct(*order_cols, "state_id"))
    num_partitions = get_task_count_for_rows(
        folder.spark, sum(df.count() for df in accepted_dfs)
    )
    return (
        cells.dropna(subset=["date"])
        .withColumn(
            "slice", F.pmod(F.xxhash64(*order_cols), F.lit(SERIES_SALT_BUCKETS))
        )
        .repartition(num_partitions, *SERIES_KEY, "slice")
        .groupBy(*DAY_KEY, "slice")
        .agg(
            F.max(F.struct(*order_cols, "sales")).alias("latest"),
            F.max(non_null_state).alias("named"),
        )
        .repartition(num_partitions, *SERIES_KEY)
        .groupBy(*DAY_KEY)
        .agg(F.max("latest")["sales"].alias("sales"), F.max("named").alias("named"))
        .withColumn(
            "state_id", F.max("named").over(Window.partitionBy(*SERIES_KEY))["state_id"]
        )
        .drop("named")
    )
