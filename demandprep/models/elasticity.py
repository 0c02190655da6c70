"""Price elasticity of weekly demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandprep.operators.histories import Histories
from demandprep.schemas import SERIES_KEY

DAYS_PER_WEEK = 7


def price_elasticity(priced_histories: Histories, group_col: str) -> DataFrame:
    """Estimate elasticity per group by regressing log units on log price with series fixed effects.

    Only weeks with all seven days observed and positive units and price are used. The elasticity
    is null if no series in the group has a price change across those weeks.
    """
    y, x = F.log("units"), F.log("sell_price")
    has_price_change = F.min("sell_price") < F.max("sell_price")
    return (
        priced_histories.weekly()
        .filter(
            (F.col("observed") == DAYS_PER_WEEK)
            & (F.col("units") > 0)
            & (F.col("sell_price") > 0)
        )
        .groupBy(*SERIES_KEY, group_col)
        .agg(
            F.count("*").alias("weeks"),
            F.when(has_price_change, F.regr_sxy(y, x)).alias("xy"),
            F.when(has_price_change, F.regr_sxx(y, x)).alias("xx"),
        )
        .groupBy(group_col)
        .agg(
            F.count("*").alias("series_count"),
            F.sum("weeks").alias("week_count"),
            F.try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
        )
    )
