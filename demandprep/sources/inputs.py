"""Readers for the raw inputs, either Parquet tables or the three source CSV files."""

import hashlib
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandprep import schemas
from demandprep.operators.days import DayAxis
from demandprep.operators.histories import Histories
from demandprep.operators.matrix import SalesMatrix
from demandprep.operators.tables import nan_as_null
from demandprep.session import scale_shuffle_partitions
from demandprep.sources.formats import parquet_scan, read_raw_csv, wide_parquet_scan
from demandprep.sources.storage import Location

# Only exploratory analysis and models use these columns, so CSV extracts for data preparation may omit them.
OPTIONAL_COLUMNS = (
    "id",
    "dept_id",
    "cat_id",
    "wday",
    "year",
    "event_type_1",
    "event_name_2",
    "event_type_2",
)


class RawInputs(ABC):
    """Wide-format sales, calendar and weekly price inputs, each loaded lazily on first access."""

    @property
    @abstractmethod
    def sales(self) -> SalesMatrix:
        """Sales with one row per series and one column per day."""

    @property
    @abstractmethod
    def calendar(self) -> DataFrame:
        """The calendar, with one row per day."""

    @property
    @abstractmethod
    def prices(self) -> DataFrame:
        """Prices by store, item and week."""

    @abstractmethod
    def locations(self) -> list[Location]:
        """Return the locations of the sales, calendar and price inputs."""

    def version(self) -> str:
        """Return a hash that changes when any file in the three inputs is added, removed or rewritten."""
        file_versions = [
            sorted(location.file_versions()) for location in self.locations()
        ]
        return hashlib.sha256(repr(file_versions).encode()).hexdigest()

    @cached_property
    def days(self) -> DayAxis:
        """The day axis of the sales matrix. Raises if a day column has no matching calendar row."""
        return DayAxis.of(self.calendar).covering(self.sales.day_columns)

    def histories(self) -> Histories:
        """Return the raw sales histories, one row per series."""
        return Histories.of(self.sales, self.days)


@dataclass(frozen=True)
class ParquetInputs(RawInputs):
    """Inputs stored as one ``<table>.parquet`` file or directory per table. NaN is treated as null."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def locations(self) -> list[Location]:
        tables = ("sales_wide", "retail_calendar", "sell_prices")
        return [Location(self.spark, self.path(table)) for table in tables]

    @cached_property
    def sales(self) -> SalesMatrix:
        scan_columns = partial(wide_parquet_scan, self.spark, self.path("sales_wide"))
        return SalesMatrix(self._scan("sales_wide"), scan_columns)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._scan("retail_calendar", schemas.CALENDAR)

    @cached_property
    def prices(self) -> DataFrame:
        return self._scan("sell_prices", schemas.PRICES)

    @cached_property
    def feed(self) -> DataFrame:
        """Store sales reports in long format."""
        return self._scan("sales_feed", schemas.FEED)

    @cached_property
    def sales_files(self) -> DataFrame:
        """Received wide-format sales files, one row per file."""
        return self._scan("sales_files", schemas.RECEIVED_FILES)

    @cached_property
    def sales_followups(self) -> DataFrame:
        """Follow-up files that correct or extend the series in `sales_files`."""
        return self._scan("sales_followups", schemas.RECEIVED_FILES)

    @cached_property
    def file_series_prices(self) -> DataFrame:
        """Weekly prices for the series in the received sales files."""
        return self._scan("file_series_prices", schemas.PRICES)

    @cached_property
    def price_files(self) -> DataFrame:
        """Received price files, one row per file."""
        return self._scan("price_files", schemas.RECEIVED_FILES)

    def _scan(self, table: str, schema: StructType | None = None) -> DataFrame:
        scale_shuffle_partitions(
            self.spark, Location(self.spark, self.path(table)).size()
        )
        df = parquet_scan(self.spark, self.path(table), schema)
        # The sales matrix is too wide to replace NaN per column; it does so after packing values into an array.
        return nan_as_null(df) if schema else df


@dataclass(frozen=True)
class CsvInputs(RawInputs):
    """Three CSV inputs with headers, each a file or a directory of files with the same header.

    Set ``line_breaks`` if labels may contain newlines; each sales or price file is then read by one task.
    """

    spark: SparkSession
    sales_path: str
    calendar_path: str
    prices_path: str
    line_breaks: bool = False

    def locations(self) -> list[Location]:
        paths = (self.sales_path, self.calendar_path, self.prices_path)
        return [Location(self.spark, path) for path in paths]

    @cached_property
    def sales(self) -> SalesMatrix:
        label_schema = schemas.build_schema(
            **dict.fromkeys(schemas.SERIES_LABELS, schemas.STRING)
        )
        return SalesMatrix(
            self._scan(
                self.sales_path, label_schema, self.line_breaks, schemas.DAY_PREFIX
            )
        )

    @cached_property
    def calendar(self) -> DataFrame:
        return self._scan(self.calendar_path, schemas.CALENDAR, line_breaks=True)

    @cached_property
    def prices(self) -> DataFrame:
        return self._scan(self.prices_path, schemas.PRICES, self.line_breaks)

    def _scan(
        self,
        path: str,
        schema: StructType,
        line_breaks: bool,
        prefix: str | None = None,
    ) -> DataFrame:
        scale_shuffle_partitions(self.spark, Location(self.spark, path).size())
        return read_raw_csv(
            self.spark, path, schema, prefix, line_breaks, OPTIONAL_COLUMNS
        )
