"""Profile each series' level, dispersion, sparsity and trend, and classify its demand."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandprep.functions import arrays
from demandprep.functions.numeric import (
    demand_type,
    percent,
    sample_std,
    total,
    coefficient_of_variation,
)
from demandprep.operators.histories import Histories
from demandprep.operators.tables import (
    aggregate_to_rows,
    with_pushdown_barrier,
    record,
    filter_by_values,
)
from demandprep.schemas import SERIES_KEY
from demandprep.settings import FULL, PRE_TEST


def build_series_profile(
    daily: DataFrame,
    scope: str,
    before: date | None = None,
    position: Column | None = None,
) -> DataFrame:
    """Build one profile row per series from a daily table, optionally using only days ``before`` a date.

    The trend is the regression slope against ``position``, which defaults to the calendar day.
    """
    if before:
        daily = daily.filter(F.col("date") < before)
    return aggregate_to_rows(
        daily, [_aggregate_profile(scope, F.lit(True), position)], SERIES_KEY
    )


def build_scoped_profiles(
    daily: DataFrame, cutoff: date, position: Column | None = None
) -> DataFrame:
    """Build each series' pre-test and full profiles in one pass. See `build_series_profile` for ``position``."""
    profiles = [
        _aggregate_profile(scope, in_scope, position)
        for scope, in_scope in _scope_filters(cutoff).items()
    ]
    return aggregate_to_rows(daily, profiles, SERIES_KEY).filter(
        F.col("total_days") > 0
    )


def quarterly_moments(daily: DataFrame) -> DataFrame:
    """Return each series' ``moments``, the per-``quarter`` aggregates that `with_pooled_statistics` needs."""
    sales = F.col("sales")
    moments = record(
        quarter=F.col("quarter"),
        days=F.count("*"),
        zeros=F.count_if(sales == 0),
        observed=F.count(sales),
        units=total(sales),
        variance=F.var_pop(sales),
    )
    quarterly_df = daily.groupBy(*SERIES_KEY, "quarter").agg(moments.alias("moments"))
    return quarterly_df.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list("moments")).alias("moments")
    )


def with_pooled_statistics(series: DataFrame) -> DataFrame:
    """Add the mean, standard deviation, sparsity and demand type over all quarters in a series' ``moments``.

    Variances are pooled around the overall mean (Chan, Golub and LeVeque, 1979) to avoid catastrophic cancellation.
    """

    def sum_squared_deviations(mean: Column) -> Column:
        def quarter_sum_of_squares(quarter: Column) -> Column:
            delta = F.try_divide(quarter["units"], quarter["observed"]) - mean
            return quarter["observed"] * (quarter["variance"] + delta * delta)

        return arrays.sum_non_null(F.transform("moments", quarter_sum_of_squares))

    fields = ("days", "zeros", "observed", "units")
    days, zeros, observed, units = (
        arrays.sum_non_null(F.col("moments")[name]) for name in fields
    )
    mean = F.try_divide(units, observed)
    return series.withColumns(
        {
            "total_days": days.cast("bigint"),
            "mean_sales": mean,
            "std_sales": F.when(
                observed > 1,
                F.sqrt(arrays.let(mean, sum_squared_deviations) / (observed - 1)),
            ),
            "zero_ratio": zeros / days,
            "missing_ratio": (days - observed) / days,
            "demand_type": demand_type(zeros / days),
        }
    )


def with_demand_type(cleaned: Histories, cutoff: date) -> Histories:
    """Add the pre-test ``demand_type`` without building and joining the pre-test profile."""
    sales = cleaned.sales_before(cutoff)
    zero_days = arrays.count_where(sales, lambda value: value == 0)
    zero_ratio = F.try_divide(zero_days, F.lit(len(cleaned.days.before(cutoff))))
    return cleaned.with_columns({"demand_type": demand_type(zero_ratio)})


def filter_by_demand_type(cleaned: Histories, kind: str, cutoff: date) -> Histories:
    """Keep the series of one pre-test demand type. A pushdown barrier avoids recomputing their cleaning."""
    classified = with_demand_type(cleaned, cutoff)
    return classified.transform(
        lambda df: filter_by_values(with_pushdown_barrier(df), demand_type=kind)
    )


def count_demand_types(profiles: DataFrame) -> DataFrame:
    """Return the series count, the count eligible for sampling and the share for each scope and demand type."""
    counts_df = profiles.groupBy("profile_scope", "demand_type").agg(
        F.count("*").alias("series_count"), F.count("cv").alias("with_cv")
    )
    scope_total = F.sum("series_count").over(Window.partitionBy("profile_scope"))
    return counts_df.withColumn(
        "share_pct", percent(F.col("series_count"), scope_total)
    )


def compute_demand_type_drift(daily: DataFrame, cutoff: date, by: str) -> DataFrame:
    """Count each group's series by demand type transition when the test period is included."""
    profiles_df = daily.groupBy(*SERIES_KEY, by).agg(
        *(
            _aggregate_profile(scope, in_scope).alias(scope)
            for scope, in_scope in _scope_filters(cutoff).items()
        )
    )
    pre_test, full = F.col(PRE_TEST), F.col(FULL)
    return profiles_df.groupBy(
        by,
        pre_test["demand_type"].alias("pre_test_type"),
        full["demand_type"].alias("full_type"),
    ).agg(
        F.count("*").alias("series_count"),
        F.avg(pre_test["mean_sales"]).alias("pre_test_mean"),
        F.avg(full["mean_sales"]).alias("full_mean"),
        F.avg(pre_test["zero_ratio"]).alias("pre_test_zero_ratio"),
        F.avg(full["zero_ratio"]).alias("full_zero_ratio"),
    )


def preview_profiles(profiles: DataFrame, rows: int) -> DataFrame:
    """Return the first ``rows`` rows of each scope in key order. Spark applies the limit before the shuffle."""
    row_no = F.row_number().over(
        Window.partitionBy("profile_scope").orderBy(*SERIES_KEY)
    )
    return profiles.select(row_no.alias("row_no"), "*").filter(F.col("row_no") <= rows)


def _scope_filters(cutoff: date) -> Mapping[str, Column]:
    return {PRE_TEST: F.col("date") < cutoff, FULL: F.lit(True)}


def _aggregate_profile(
    scope: str, in_scope: Column, position: Column | None = None
) -> Column:
    """Return an aggregate expression that profiles the rows in scope. Ratio denominators include missing days."""
    position = F.unix_date("date") if position is None else position
    sales = F.when(in_scope, F.col("sales").cast("double"))
    days = F.count_if(in_scope)
    mean, std = F.avg(sales), sample_std(sales)
    zero_ratio = F.try_divide(F.count_if(sales == 0), days)
    return record(
        mean_sales=mean,
        std_sales=std,
        cv=coefficient_of_variation(std, mean),
        zero_ratio=zero_ratio,
        missing_ratio=F.try_divide(days - F.count(sales), days),
        trend_slope=F.coalesce(F.regr_slope(sales, position), F.lit(0.0)),
        total_days=days,
        demand_type=demand_type(zero_ratio),
        profile_scope=scope,
    )
