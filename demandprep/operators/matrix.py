"""Reshape the wide sales matrix into long format (one row per cell) or one array per series."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandprep.errors import InputError
from demandprep.functions import arrays
from demandprep.functions.text import parse_as
from demandprep.operators.tables import union_all
from demandprep.schemas import DAY_PREFIX, DOUBLE, SERIES_KEY, STRING
from demandprep.session import readers_per_file

# Each column group needs a separate scan, so groups narrower than about this are not worth the overhead.
MIN_GROUP_WIDTH = 240


@dataclass(frozen=True)
class SalesMatrix:
    """A wide ``frame`` with one row per series, holding its label columns and one column per day.

    Columnar sources also provide ``scan``, which reads only the columns in a given schema. Parquet row
    groups are not splittable by row, so a matrix with fewer files than cores is split by column instead.
    """

    frame: DataFrame
    scan: Callable[[StructType], DataFrame] | None = None
    prefix: str = DAY_PREFIX

    @cached_property
    def day_columns(self) -> list[str]:
        """The day column names, in schema order."""
        names = [name for name in self.frame.columns if name.startswith(self.prefix)]
        if not names:
            raise InputError(
                f"the sales matrix has no column that starts with {self.prefix!r}"
            )
        return names

    @cached_property
    def labels(self) -> list[str]:
        """The names of all non-day columns."""
        return [name for name in self.frame.columns if not name.startswith(self.prefix)]

    @property
    def spread_over(self) -> int | None:
        """The default parallelism if the matrix has too few files to use all cores, otherwise None."""
        return (
            self.frame.sparkSession.sparkContext.defaultParallelism
            if self._readers_per_file > 1
            else None
        )

    def series(self) -> DataFrame:
        """Return the label columns of every series without reading any day columns."""
        return self._reading([]).select(*self.labels)

    def cell_count(self) -> int:
        """Return series times day columns, which is the row count of any daily table built from the matrix."""
        return self.series().count() * len(self.day_columns)

    def melt(
        self,
        var_name: str = "d",
        value_name: str = "sales",
        only: Sequence[str] | None = None,
    ) -> DataFrame:
        """Unpivot to one row per series and day column, keeping null cells and avoiding a shuffle.

        If ``only`` is given, just those day columns are read.
        Exploding an array is an order of magnitude faster than ``unpivot`` at this width.
        """
        columns = self.day_columns if only is None else only
        if not columns:
            return self.melt(var_name, value_name, self.day_columns[:1]).limit(0)
        groups_df = self._in_groups(
            columns, lambda _, names: arrays.array_literal(names, "string")
        )
        exploded_df = groups_df.select(
            "*", F.posexplode_outer("cells").alias("position", value_name)
        )
        return exploded_df.select(
            *self.labels, F.get("tag", "position").alias(var_name), value_name
        )

    def pack(self, columns: Sequence[str], output_col: str) -> DataFrame:
        """Return one row per series with its labels and an array of ``columns``, in the given order.

        A matrix with enough files to use all cores is packed during the scan. A smaller one is also
        repartitioned by series across the cores, because each row has thousands of cells to process.
        """
        if not self.spread_over:
            return self._reading(columns).select(
                *self.labels, self._cells(columns).alias(output_col)
            )
        # A string tag, unlike a numeric one, lets all groups share the same generated code.
        groups_df = self._in_groups(
            columns, lambda group_index, _: F.lit(f"{group_index:04}")
        )
        sorted_groups = F.sort_array(F.collect_list(F.struct("tag", "cells")))
        return (
            groups_df.repartition(self.spread_over, *SERIES_KEY)
            .groupBy(*self.labels)
            .agg(F.flatten(sorted_groups["cells"]).alias(output_col))
        )

    @cached_property
    def _readers_per_file(self) -> int:
        return readers_per_file(self.frame)

    def _in_groups(
        self, columns: Sequence[str], make_tag: Callable[[int, list], Column]
    ) -> DataFrame:
        """Return one row per series and group of ``columns``, with the labels, a ``tag`` and the ``cells``."""
        num_groups = (
            min(self._readers_per_file, len(columns) // MIN_GROUP_WIDTH)
            if self.scan
            else 1
        )
        width = math.ceil(len(columns) / max(1, num_groups))
        column_groups = [
            list(columns[start : start + width])
            for start in range(0, len(columns), width)
        ]
        label_cols = [F.col(name) for name in self.labels]
        return union_all(
            self._reading(names).select(
                *label_cols,
                make_tag(group_index, names).alias("tag"),
                self._cells(names).alias("cells"),
            )
            for group_index, names in enumerate(column_groups)
        )

    def _reading(self, columns: Sequence[str]) -> DataFrame:
        """Return a DataFrame containing the labels and ``columns``. A pruned scan is much faster to plan."""
        if self.scan is None:
            return self.frame
        required_cols = {*self.labels, *columns}
        return self.scan(
            StructType(
                [field for field in self.frame.schema if field.name in required_cols]
            )
        )

    def _cells(self, columns: Sequence[str]) -> Column:
        """Combine the columns into an array of nullable doubles, parsing string cells in a single loop."""
        quoted = ", ".join("`" + name.replace("`", "``") + "`" for name in columns)
        if self.frame.schema[columns[0]].dataType != STRING:
            return arrays.nan_to_null(F.expr(f"CAST(array({quoted}) AS array<double>)"))
        return F.transform(
            F.expr(f"array({quoted})"), lambda cell: parse_as(cell, DOUBLE, "sales")
        )
