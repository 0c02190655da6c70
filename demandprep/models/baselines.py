"""Naive baseline forecasts that use a rolling mean or lagged value and require no training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandprep.functions.numeric import mae, rmse
from demandprep.operators.tables import record

# Features available for every day of a 14-day forecast horizon.
BASELINES = ("rolling_7", "rolling_28", "lag_14", "lag_28")


def score_baselines(
    df: DataFrame, group_cols: Sequence[str], methods: Sequence[str] = BASELINES
) -> DataFrame:
    """Compute error metrics per group, using each column in ``methods`` as the forecast of ``sales``."""
    sales = F.col("sales")
    forecast = F.col("forecast")
    forecasts = F.array(
        *(record(method=name, forecast=F.col(name)) for name in methods)
    )
    return (
        df.select(*group_cols, "sales", F.inline(forecasts))
        .dropna(subset=["sales", "forecast"])
        .groupBy(*group_cols, "method")
        .agg(
            F.count("*").alias("scored_rows"),
            mae(forecast - sales).alias("mae"),
            rmse(forecast - sales).alias("rmse"),
            F.sum(sales).alias("actual_units"),
            F.sum(forecast).alias("forecast_units"),
        )
    )
