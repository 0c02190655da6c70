"""Versioned Parquet tables that support upserts and appends without a full rewrite.

Each commit writes a new folder, ``v<number>``, and becomes visible once its commit marker is written. An
interrupted write therefore leaves the previous version readable, and a numbered commit is idempotent
under replay. ``v0`` is the optional initial load; later versions hold changed rows.
Every 8th version also compacts the 7 before it, every 64th the 63 before it and so on, so a reader
opens few folders. For keyed tables, every 512th is a full snapshot. A table supports one writer at a time.

Within a version, rows are partitioned by period, and each file is sorted by a hash bucket of the series key.
Lookups prune partitions by period and use Parquet statistics to skip other buckets.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandprep.errors import MissingOutputError
from demandprep.operators.joins import BloomFilter, is_broadcastable, broadcast_if_small
from demandprep.operators.tables import (
    conform_to_schema,
    get_latest_per_key,
    union_all,
    union_with_label,
)
from demandprep.schemas import BOOLEAN, INT, SERIES_KEY, build_schema
from demandprep.session import checkpointed, saved, create_small_df
from demandprep.sources.formats import parquet_scan, parquet_sink, unsorted_parquet_sink
from demandprep.sources.storage import Location

INITIAL_LOAD = 0
FOLD_EVERY = 8
WHOLE_TABLE_EVERY = 512
MARKER = "_COMMITTED"
MAY_MATCH = "_may_match"

BUCKETS = 1024
# Maps each time key to the SQL expression for its period number (a quarter or a day) and a modulus.
# The modulus caps the partition count, so outlier days or weeks cannot create unbounded numbers of folders.
PERIODS = {
    "date": ("unix_date(date) DIV 91", 32),
    "wm_yr_wk": ("wm_yr_wk DIV 100 * 4 + wm_yr_wk % 100 DIV 14", 32),
    "d": ("try_cast(regexp_substr(d, '[0-9]+') AS INT) DIV 91", 32),
    "quarter": ("quarter", 32),
    "window_start": ("unix_seconds(window_start) DIV 86400 DIV 91", 32),
    "report_date": ("unix_date(report_date)", 512),
}


def series_bucket() -> Column:
    """Return the hash bucket of the series key, used as the sort key within files."""
    return F.pmod(F.xxhash64(*SERIES_KEY), F.lit(BUCKETS)).cast("int")


@dataclass(frozen=True)
class VersionedTable:
    """A table with ``keys`` as its primary key, or an append-only table if there are no keys.

    ``period_key`` names the column, one of `PERIODS`, used to partition a table that is queried by time.
    """

    location: Location
    schema: StructType
    keys: Sequence[str] = ()
    period_key: str | None = None

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next(filter(self.has, sorted(self._started(), reverse=True)), None)

    def next_version(self) -> int:
        """Return the version number of the next commit."""
        return (self.version() or 0) + 1

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return (self._folder(version) / MARKER).exists()

    def load(self, rows: DataFrame, gather: bool = True) -> None:
        """Write the initial load, unless the table already exists.

        With ``gather``, rows are shuffled so that each period has few files, as in a commit. This is unnecessary
        when each task has enough rows to fill a file in every period, e.g. when it explodes series. Without it,
        rows are written in input order, so lookups are fastest if the input is sorted by `series_bucket`.
        """
        if self.version() is None:
            self._write(conform_to_schema(rows, self.schema), INITIAL_LOAD, gather)

    def commit(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows``, which must be unique by key, or append them if the table has no keys.

        This is a no-op if ``version`` is already committed.
        """
        next_version = self.next_version()
        version = version or next_version
        if version > next_version:
            raise MissingOutputError(
                f"{self.location.path} lacks the versions before {version}"
            )
        if version == next_version:
            versions_to_compact = set(self._layers(version - 1)) - set(
                self._layers(version)
            )
            layers = {
                old_version: self._scan(old_version)
                for old_version in versions_to_compact
            }
            self._write(
                self._merged(layers | {version: conform_to_schema(rows, self.schema)}),
                version,
            )

    def accumulate(
        self,
        rows: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Aggregate ``rows`` with the stored rows that have the same keys, and commit the result.

        ``reduce_fn`` must return one row per key and accept its own output as input.
        """
        reduced_df = conform_to_schema(reduce_fn(rows), self.schema)
        if self.version() is not None:
            reduced_df = checkpointed(reduced_df)
            reduced_df = reduce_fn(
                reduced_df.unionByName(self.lookup(reduced_df.select(*self.keys)))
            )
        self.commit(reduced_df, version)

    def read(self) -> DataFrame:
        """Read the table as of its latest committed version."""
        return self._merged(
            {layer: self._scan(layer) for layer in self._layers(self.version() or 0)}
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows matching ``keys_df``, which holds distinct values of some or all key columns."""
        if self.version() is None:
            return self._newest_rows({})
        layout_cols = self._places(keys_df.columns)
        key_count, *layout_values = keys_df.agg(
            F.count("*"), *map(F.collect_set, layout_cols.values())
        ).first()
        filters = dict(zip(layout_cols, layout_values, strict=True))
        layers = {
            layer: self._scan(layer, **filters)
            for layer in self._layers(self.version())
        }
        matches = {
            layer: self._join_keys(df, keys_df, key_count, "left_semi")
            for layer, df in layers.items()
        }
        return self._newest_rows(matches)

    def superseded_folders(self) -> list[str]:
        """Return the version folders that only readers of older versions need; cleanup may delete them."""
        latest = self.version() or 0
        active = self._layers(latest)
        return [
            self._folder(v).path
            for v in sorted(self._started())
            if v < latest and v not in active
        ]

    def _places(self, columns: Sequence[str]) -> dict[str, Column]:
        """Return expressions for whichever of ``period`` and ``bucket`` can be derived from ``columns``."""
        layout_cols = {}
        if self.period_key in columns:
            period_sql, modulus = PERIODS[self.period_key]
            layout_cols["period"] = F.pmod(
                F.coalesce(F.expr(period_sql), F.lit(0)), F.lit(modulus)
            ).cast("int")
        if set(SERIES_KEY) <= set(columns):
            layout_cols["bucket"] = series_bucket()
        return layout_cols

    def _write(self, rows: DataFrame, version: int, gather: bool = True) -> None:
        layout_cols = self._places(self.schema.names)
        rows = rows.withColumns(layout_cols)
        if gather and layout_cols:
            if self.period_key:
                rows = rows.hint("rebalance", "period")
            rows = rows.sortWithinPartitions(*layout_cols)
        sink = parquet_sink if gather else unsorted_parquet_sink
        sink(rows, self._folder(version).path, ["period"] if self.period_key else [])
        (self._folder(version) / MARKER).write_text("")

    def _scan(self, version: int, **only: list[int]) -> DataFrame:
        layout_schema = build_schema(
            **dict.fromkeys(self._places(self.schema.names), INT)
        )
        schema = StructType([*self.schema, *layout_schema])
        df = parquet_scan(self.location.spark, self._folder(version).path, schema)
        for column, values in only.items():
            df = df.filter(
                f"{column} IN ({', '.join(map(str, sorted(values))) or 'NULL'})"
            )
        return df.select(*self.schema.names)

    def _layers(self, version: int) -> list[int]:
        """Return the versions needed to reconstruct the table as of ``version``."""
        if version == INITIAL_LOAD:
            return [version] if self.has(version) else []
        return (
            [version]
            if self._is_whole(version)
            else [*self._layers(version - _count_commits(version)), version]
        )

    def _is_whole(self, version: int) -> bool:
        return bool(self.keys) and version % WHOLE_TABLE_EVERY == 0

    def _merged(self, layers: dict[int, DataFrame]) -> DataFrame:
        """Merge layers like `_newest_rows`, but avoid shuffling a full snapshot."""
        if len(layers) < 2 or not self._is_whole(min(layers)):
            return self._newest_rows(layers)
        snapshot_df = layers.pop(min(layers))
        updated_keys = union_all(layers.values()).select(*self.keys)
        unchanged_df = self._join_keys(
            snapshot_df, updated_keys, updated_keys.count(), "left_anti"
        )
        return self._newest_rows(layers).unionByName(unchanged_df)

    def _join_keys(
        self, rows: DataFrame, keys: DataFrame, key_count: int, how: str
    ) -> DataFrame:
        """Semi- or anti-join a layer with ``key_count`` keys, shuffling only the rows that may match.

        If there are too many keys to broadcast, those whose time value is absent from the layer are dropped,
        and a Bloom filter built from the rest selects the candidate rows for the join.
        """
        if is_broadcastable(key_count):
            return rows.join(F.broadcast(keys), keys.columns, how)
        if self.period_key in keys.columns:
            time_values = broadcast_if_small(
                saved(rows.select(self.period_key).distinct())
            )
            keys = keys.join(time_values, self.period_key, "left_semi").select(
                *keys.columns
            )
        keys = saved(keys)
        key_hash = F.xxhash64(
            *(F.col(name).try_cast(self.schema[name].dataType) for name in keys.columns)
        )
        flagged_df = BloomFilter.of(keys, key_hash).flagged(rows, key_hash, MAY_MATCH)
        # Materialize the candidates, or the optimizer moves the join ahead of the Bloom filter.
        joined_df = saved(flagged_df.filter(MAY_MATCH)).join(
            keys.hint("merge"), keys.columns, how
        )
        if how == "left_anti":
            joined_df = joined_df.unionByName(flagged_df.filter(~F.col(MAY_MATCH)))
        return joined_df.drop(MAY_MATCH)

    def _newest_rows(self, layers: dict[int, DataFrame]) -> DataFrame:
        if not layers:
            return create_small_df(self.location.spark, [], self.schema)
        df = union_with_label("version", layers)
        if self.keys and len(layers) > 1:
            df = get_latest_per_key(df, self.keys, ["version"])
        return df.select(*self.schema.names)

    def _started(self) -> list[int]:
        names = self.location.children()
        return [
            int(name[1:])
            for name in names
            if name.startswith("v") and name[1:].isdecimal()
        ]

    def _folder(self, version: int) -> Location:
        return self.location / f"v{version}"


@dataclass(frozen=True)
class SoftDeleteTable:
    """A keyed `VersionedTable` with soft deletes: a tombstone row hides earlier rows with the same key."""

    location: Location
    schema: StructType
    keys: Sequence[str]

    def version(self) -> int | None:
        return self._marked.version()

    def has(self, version: int) -> bool:
        return self._marked.has(version)

    def read(self) -> DataFrame:
        return self._standing(self._marked.read())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        return self._standing(self._marked.lookup(keys_df))

    def commit(self, rows: DataFrame, version: int | None = None) -> None:
        self._marked.commit(rows.withColumn("is_withdrawn", F.lit(False)), version)

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, version: int | None = None
    ) -> None:
        """Soft-delete the stored rows ``old_df`` and upsert ``new_df`` in one commit, skipping unchanged rows."""
        row = F.struct(*self.schema.names)
        is_new = F.col("is_fresh")
        combined_df = union_with_label(
            "is_fresh", {False: old_df, True: conform_to_schema(new_df, self.schema)}
        )
        paired_df = combined_df.groupBy(*self.keys).agg(
            F.max(F.when(is_new, row)).alias("fresh"),
            F.max(F.when(~is_new, row)).alias("stale"),
        )
        changes_df = paired_df.filter("NOT fresh <=> stale").withColumn(
            "row", F.coalesce("fresh", "stale")
        )
        self._marked.commit(
            changes_df.select("row.*", F.isnull("fresh").alias("is_withdrawn")), version
        )

    @property
    def _marked(self) -> VersionedTable:
        schema = StructType([*self.schema, *build_schema(is_withdrawn=BOOLEAN)])
        return VersionedTable(self.location, schema, self.keys)

    def _standing(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~F.col("is_withdrawn")).select(*self.schema.names)


def _count_commits(version: int) -> int:
    """Return the number of commits compacted into ``version``, including its own."""
    return (
        FOLD_EVERY * _count_commits(version // FOLD_EVERY)
        if version % FOLD_EVERY == 0
        else 1
    )
