"""Multiplicative weekday, month and holiday factors, estimated by iterative proportional fitting."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandprep.functions.calendar import is_holiday
from demandprep.operators.days import DayAxis
from demandprep.operators.exploration import MONTHS, WDAYS, aggregate_daily_totals
from demandprep.schemas import BIGINT, DOUBLE, INT, STRING, build_schema

DIMENSIONS = ["wday", "month", "holiday"]
ORDINARY_CELLS = len(WDAYS) * len(MONTHS)
CONVERGENCE_TOLERANCE = 1e-13
MAX_ITERATIONS = 10_000


def fit_seasonal_factors(sales_df: DataFrame, days: DayAxis, by: str) -> DataFrame:
    """Fit a base level and a factor for each weekday, month and holiday flag, per group.

    Returns (negative sales) are excluded. A group needs non-holiday sales in every weekday-month combination
    to be fitted. Spark first aggregates each group to at most 168 rows, so the fit is independent of its size.
    """
    totals_df = (
        aggregate_daily_totals(sales_df.where(F.col("sales") >= 0), days, [by])
        .withColumn("holiday", is_holiday(F.col("event_name_1")))
        .groupBy(by, *DIMENSIONS)
        .agg(F.sum("observed").alias("observed"), F.sum("units").alias("units"))
    )
    schema = build_schema(
        **{by: STRING},
        dimension=STRING,
        dimension_value=INT,
        observed=BIGINT,
        units=DOUBLE,
        factor=DOUBLE,
        base=DOUBLE,
    )
    return totals_df.groupBy(by).applyInPandas(_make_group_fitter(schema.names), schema)


def _make_group_fitter(
    columns: list[str],
) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Build the per-group fit function as a closure, so executors don't need this package installed."""

    def fit_group(key: tuple, totals: pd.DataFrame) -> pd.DataFrame:
        if ((totals.holiday == 0) & (totals.units > 0)).sum() < ORDINARY_CELLS:
            return pd.DataFrame(columns=columns)
        values, codes = zip(
            *(np.unique(totals[name], return_inverse=True) for name in DIMENSIONS)
        )
        target_margins = [np.bincount(code, totals.units) for code in codes]
        factors = [np.ones(len(margin)) for margin in target_margins]
        fitted = totals.observed.to_numpy(float)
        for _ in range(MAX_ITERATIONS):
            max_change = 0.0
            for code, target, factor in zip(codes, target_margins, factors):
                margin = np.bincount(code, fitted)
                ratio = np.divide(
                    target, margin, out=np.ones_like(margin), where=margin > 0
                )
                factor *= ratio
                fitted = fitted * ratio[code]
                max_change = max(max_change, np.abs(ratio - 1).max())
            if max_change < CONVERGENCE_TOLERANCE:
                break
        else:
            raise ArithmeticError(f"the seasonal factors of {key[0]} did not settle")
        base = np.prod([factor.mean() for factor in factors])
        rows = [
            (
                key[0],
                name,
                value,
                totals.observed[code == i].sum(),
                target[i],
                normalized_factor,
                base,
            )
            for name, dimension_values, code, target, factor in zip(
                DIMENSIONS, values, codes, target_margins, factors
            )
            for i, (value, normalized_factor) in enumerate(
                zip(dimension_values, factor / factor.mean())
            )
        ]
        return pd.DataFrame(rows, columns=columns)

    return fit_group
