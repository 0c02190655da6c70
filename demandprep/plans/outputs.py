"""The stored outputs of a preparation run, and the commit markers that identify complete ones."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from demandprep import schemas
from demandprep.errors import MissingOutputError
from demandprep.operators.tables import (
    named,
    nan_as_null,
    require_schema,
    try_conform_to_schema,
)
from demandprep.session import scale_shuffle_partitions
from demandprep.sources import formats
from demandprep.sources.inputs import RawInputs
from demandprep.sources.storage import Location

COMMIT_MARKER_FILE = "_RECEIPT.json"


@dataclass(frozen=True, eq=False)
class OutputSpec:
    """The folder name, schema and file format of a table written by a pipeline step."""

    name: str
    schema: StructType
    sink: Callable[[DataFrame, str], None] = formats.daily_parquet_sink
    scan: Callable[[SparkSession, str, StructType | None], DataFrame] = (
        formats.daily_parquet_scan
    )


DAILY_SALES = OutputSpec("daily_sales", schemas.DAILY_SALES)
CLEAN = OutputSpec("clean", schemas.CLEAN)
CALENDAR_FEATURES = OutputSpec("calendar_features", schemas.CALENDAR_FEATURES)
FEATURES = OutputSpec("features", schemas.FEATURES)
SAMPLING_PROFILE = OutputSpec(
    "sampling_profile", schemas.PROFILE, formats.csv_sink, formats.csv_scan
)
ANALYSIS_PROFILE = OutputSpec(
    "analysis_profile", schemas.PROFILE, formats.csv_sink, formats.csv_scan
)
SELECTED_SERIES = OutputSpec(
    "selected_series", schemas.SELECTION, formats.csv_sink, formats.csv_scan
)
FOLDS = OutputSpec("folds", schemas.FOLDS, formats.json_sink, formats.json_scan)


@dataclass(frozen=True)
class OutputFolder:
    """A folder with one subfolder per output.

    An output is complete once it has a commit marker, which is written after its data and deleted with
    it. The marker records the output's lineage (its settings and the version of the raw inputs or upstream
    output it was built from) and the metadata (``facts``) that its step reported.
    """

    spark: SparkSession
    root: str

    def location(self, output: OutputSpec) -> Location:
        return Location(self.spark, self.root) / output.name

    def write(
        self,
        output: OutputSpec,
        df: DataFrame,
        *,
        source: OutputSpec | RawInputs | None = None,
        settings: object = None,
        measures: Mapping[str, Column] | None = None,
        facts: Mapping[str, object] | None = None,
    ) -> dict:
        """Validate the DataFrame's schema, overwrite the output, and return its metadata.

        The aggregates in ``measures`` are computed on the written rows and merged into ``facts``.
        """
        require_schema(df, output.schema, output.name)
        lineage = self._origin(source, settings)
        path = self.location(output).path
        output.sink(df, path)
        facts = dict(facts or {})
        if measures:
            facts |= (
                output.scan(self.spark, path, output.schema)
                .agg(*named(measures))
                .first()
                .asDict()
            )
        marker = {"version": uuid.uuid4().hex, "origin": lineage, "facts": facts}
        (self.location(output) / COMMIT_MARKER_FILE).write_text(
            json.dumps(marker, indent=2)
        )
        return facts

    def read(self, output: OutputSpec) -> DataFrame:
        """Read a complete output with its declared schema."""
        self.require(output)
        return output.scan(self.spark, self.location(output).path, output.schema)

    def read_flagged(self, output: OutputSpec) -> DataFrame:
        """Like `ExternalRun.read_flagged`, but the malformed flag is always false for this library's outputs."""
        return self.read(output).withColumn(formats.MALFORMED_COLUMN, F.lit(False))

    def read_as_stored(self, output: OutputSpec) -> DataFrame:
        """Read a complete output with the schema of its files rather than the declared one."""
        self.require(output)
        return output.scan(self.spark, self.location(output).path, None)

    def bare_files(self) -> ExternalRun:
        """Return the complete features and pre-test profile as an `ExternalRun`, for permissive reading."""
        for output in (FEATURES, SAMPLING_PROFILE):
            self.require(output)
        return ExternalRun(
            self.spark,
            self.location(FEATURES).path,
            self.location(SAMPLING_PROFILE).path,
        )

    def require(self, output: OutputSpec) -> None:
        """Raise `MissingOutputError` unless the output is complete."""
        if not self._receipt(output):
            raise MissingOutputError(
                f"{self.location(output).path} is missing or incomplete"
            )

    def facts(self, output: OutputSpec) -> dict:
        """Return the metadata recorded by the step that wrote a complete output."""
        self.require(output)
        return self._receipt(output)["facts"]

    def is_current(
        self,
        output: OutputSpec,
        source: OutputSpec | RawInputs | None,
        settings: object,
    ) -> bool:
        """Check that the output is complete and matches these settings and the current version of any ``source``."""
        return (
            self._origin(source, settings).items()
            <= self._receipt(output).get("origin", {}).items()
        )

    def _origin(self, source: OutputSpec | RawInputs | None, settings: object) -> dict:
        lineage = {"settings": repr(settings)}
        if isinstance(source, RawInputs):
            lineage["source_version"] = source.version()
        elif source:
            lineage["source_version"] = self._receipt(source).get("version")
        return lineage

    def _receipt(self, output: OutputSpec) -> dict:
        """Read the output's commit marker; return an empty dict if it is missing or partially written."""
        marker_file = self.location(output) / COMMIT_MARKER_FILE
        try:
            return json.loads(marker_file.read_text()) if marker_file.exists() else {}
        except json.JSONDecodeError:
            return {}


@dataclass(frozen=True)
class ExternalRun:
    """Read-only outputs written by another tool: plain files or folders without commit markers.

    The features are Parquet, the pre-test profile and the selection are CSV with a header, and the folds are
    JSON. A comparison needs only the first two.
    """

    spark: SparkSession
    features: str
    sampling_profile: str
    selected_series: str | None = None
    folds: str | None = None

    def read_as_stored(self, output: OutputSpec) -> DataFrame:
        """Read an output with the schema of its files; CSV and JSON columns are read as strings."""
        location = Location(self.spark, getattr(self, output.name))
        if not location.path or all(
            name.startswith(("_", ".")) for name in location.children()
        ):
            raise MissingOutputError(
                f"{location.path or output.name} is missing or empty"
            )
        scale_shuffle_partitions(self.spark, location.size())
        if output is FEATURES:
            return formats.read_raw_parquet(self.spark, location.path, "date")
        if output is FOLDS:
            string_schema = schemas.build_schema(
                **dict.fromkeys(output.schema.names, schemas.STRING)
            )
            return formats.read_raw_json(self.spark, location.path, string_schema)
        return formats.read_csv_permissive(self.spark, location.path)

    def read(self, output: OutputSpec) -> DataFrame:
        """Read an output with its declared schema; NaN, missing and unparsable values become null."""
        return self.read_flagged(output).drop(formats.MALFORMED_COLUMN)

    def read_flagged(self, output: OutputSpec) -> DataFrame:
        """Like `read`, plus `formats.MALFORMED_COLUMN`, which flags CSV lines with too few or too many fields."""
        flagged_schema = StructType(
            [*output.schema, StructField(formats.MALFORMED_COLUMN, schemas.BOOLEAN)]
        )
        return nan_as_null(
            try_conform_to_schema(self.read_as_stored(output), flagged_schema)
        )
