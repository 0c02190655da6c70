"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandprep.errors import SchemaError

TICK_UNITS = {"timestamp": "microsecond", "timestamp_ntz": "microsecond", "date": "day"}


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: object) -> Column:
    """Build a named struct from columns and literals."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def aggregate_to_rows(
    df: DataFrame, records: Iterable[Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate in a single pass and return one row per group and struct of aggregates."""
    aggregated_df = df.groupBy(*group_cols).agg(F.array(*records).alias("records"))
    return aggregated_df.select(*group_cols, F.inline_outer("records"))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, blocking predicate pushdown so that columns are computed before later filters.

    The optimizer inlines a column's full expression into each filter on it. For expensive columns that
    duplicates work, and it can grow the generated code beyond what the JVM compiles. The optimizer does
    not push these filters through a single-row generator.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def conform_to_schema(df: DataFrame, schema: StructType, *extra_cols: str) -> DataFrame:
    """Select and cast the schema's columns in schema order, followed by ``extra_cols``."""
    casts = (
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return df.selectExpr(*casts, *extra_cols)


def try_conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Like `conform_to_schema`, but missing columns and values that fail to cast become null."""
    columns = {
        name: F.col(name) if name in df.columns else F.lit(None)
        for name in schema.names
    }
    return df.select(
        *(columns[f.name].try_cast(f.dataType).alias(f.name) for f in schema)
    )


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null; other tools use NaN for missing numbers, but Spark treats it as a value."""
    float_types = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    return df.withColumns(
        {
            n: F.nanvl(f"`{n}`", F.lit(None).cast(dtype))
            for n, dtype in float_types.items()
        }
    )


def to_ticks(df: DataFrame, column: str) -> Column:
    """Convert timestamps to epoch microseconds and dates to epoch days; numbers are unchanged.

    A timestamp without a time zone is treated as UTC, regardless of the session time zone.
    """
    converters = {
        "timestamp": F.unix_micros,
        "timestamp_ntz": _timestamp_ntz_to_micros,
        "date": F.unix_date,
    }
    return converters.get(dict(df.dtypes)[column], F.col)(column)


def require_same_tick_unit(*time_dfs: DataFrame) -> None:
    """Raise unless `to_ticks` gives the same unit for all columns of these DataFrames, so they are comparable."""
    dtypes = {dtype for df in time_dfs for _, dtype in df.dtypes}
    if len({TICK_UNITS.get(dtype) for dtype in dtypes}) > 1:
        raise SchemaError(
            f"times of the types {', '.join(sorted(dtypes))} can't be compared; cast them first"
        )


def resolve_name_collisions(
    existing: Sequence[str], added: Sequence[str], suffix: str = "_right"
) -> dict[str, str]:
    """Map each added column to a non-colliding name, appending the suffix as many times as needed."""
    resolved = {}
    reserved = {name.lower() for name in existing}
    used = reserved | {name.lower() for name in added}
    for name in added:
        candidate = name
        while name.lower() in reserved and candidate.lower() in used:
            candidate += suffix
        resolved[name] = candidate
        used.add(candidate.lower())
    return resolved


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise unless the DataFrame's column names, order and types match the schema exactly."""
    expected = [(field.name, field.dataType.simpleString()) for field in schema]
    if df.dtypes != expected:
        raise SchemaError(
            f"{table_name} must have the columns {expected}, but has {df.dtypes}"
        )


def filter_by_values(df: DataFrame, **column_values: object) -> DataFrame:
    """Keep the rows where every named column equals the given value."""
    conditions = (F.col(name) == value for name, value in column_values.items())
    return df.filter(reduce(lambda left, right: left & right, conditions, F.lit(True)))


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows where ``column`` is greater than zero."""
    return df.filter(F.col(column) > 0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's key as a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def take_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1; each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order_by``, totaling the ``summed`` columns per key.

    Uses an aggregation rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *summed)
    ]
    aggregated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("latest"),
        *(F.sum(name).alias(name) for name in summed),
    )
    return aggregated_df.select(*keys, "latest.*", *summed).select(*df.columns)


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, total row count and non-null count."""
    return aggregate_to_rows(
        df,
        (
            record(
                column_name=name,
                column_position=position,
                data_type=data_type,
                row_count=F.count("*"),
                non_null=F.count(name),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ),
    )


def _timestamp_ntz_to_micros(column: str) -> Column:
    elapsed = F.col(column) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(19, 6)") * 1_000_000).cast("long")
