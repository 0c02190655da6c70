"""Streaming job that ingests price files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandprep.operators.tables import get_latest_per_key, filter_positive
from demandprep.schemas import BIGINT, INT, PRICE_KEY, PRICES, TIMESTAMP, build_schema
from demandprep.sources.received import LINE_ORDER, PRICE_FILES, REJECTED_LINES
from demandprep.sources.storage import Location
from demandprep.sources.versioned import VersionedTable
from demandprep.streaming.jobs import StreamJob

LATEST_PRICES = StructType(
    [
        *PRICES,
        *build_schema(
            file_id=BIGINT, received_at=TIMESTAMP, line_count=BIGINT, line_no=INT
        ),
    ]
)


def get_line_quarantine_table(folder: Location) -> VersionedTable:
    """Return the table of lines rejected by `latest_prices`."""
    return VersionedTable(folder / "quarantine", REJECTED_LINES)


def latest_prices(files_df: DataFrame, folder: Location) -> StreamJob:
    """Maintain the latest positive price per store, item and week, deduplicating files by ``file_id``."""
    table = VersionedTable(
        folder / "latest_prices", LATEST_PRICES, PRICE_KEY, period_key="wm_yr_wk"
    )

    def get_latest_lines(lines_df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            lines_df, PRICE_KEY, LINE_ORDER, summed=["line_count"]
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        accepted_df, rejected_df = PRICE_FILES.accepted_and_rejected(batch_df)
        get_line_quarantine_table(folder).commit(rejected_df, version)
        lines_df = filter_positive(accepted_df, "sell_price")
        table.accumulate(
            lines_df.withColumn("line_count", F.lit(1)), get_latest_lines, version
        )

    return StreamJob(folder, files_df.dropDuplicates(["file_id"]), process_batch, table)
