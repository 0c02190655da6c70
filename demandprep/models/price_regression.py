"""Price- and calendar-aware forecasting with one linear regression per demand type.

Features use only sales from before the forecast origin, so they are available for the whole horizon. Training
data comes from consecutive horizon-length windows before the origin, each with its start as the forecast origin.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.functions import arrays
from demandprep.models.least_squares import (
    LinearModel,
    compute_moments_by_group,
    predict,
)
from demandprep.operators.features import FLAG_INPUT_COLUMNS, calendar_flags
from demandprep.operators.folds import FoldWindow, for_each_window
from demandprep.operators.histories import PRICES, SALES, Histories
from demandprep.operators.joins import join_calendar

METHOD = "price_regression"
LEVEL_DAYS = 28
ROLLING_MEAN_WINDOWS = {"mean_7": 7, "mean_112": 112}
HORIZON_SAFE_LAGS = {"lag_14": 14, "lag_28": 28}
SCALED_FLAGS = ("is_weekend", "is_holiday", "snap")
TERMS = [
    "level",
    *ROLLING_MEAN_WINDOWS,
    *HORIZON_SAFE_LAGS,
    *(f"level_{name}" for name in (*SCALED_FLAGS, "price_change")),
]


def fit(
    priced_histories: Histories, origin: int, horizon: int
) -> dict[str, LinearModel]:
    """Fit one model per ``demand_type`` on the days whose ``day_no`` is less than ``origin``."""
    starts = range(origin - horizon, 0, -horizon)
    train_df = build_horizon_features(
        priced_histories, [FoldWindow(0, start, horizon) for start in starts]
    ).dropna(subset=["sales"])
    return {
        demand_type: moments.fit()
        for demand_type, moments in compute_moments_by_group(
            train_df, TERMS, "sales", "demand_type"
        ).items()
    }


def forecast(models: Mapping[str, LinearModel]) -> Column:
    """Predict sales for a `build_horizon_features` row, falling back to ``level`` if its demand type has no model."""
    predictions = (
        F.when(F.col("demand_type") == demand_type, predict(model.weights))
        for demand_type, model in models.items()
    )
    return F.greatest(F.coalesce(*predictions, F.col("level")), F.lit(0.0))


def build_horizon_features(
    priced_histories: Histories, windows: Sequence[FoldWindow]
) -> DataFrame:
    """Build one row per series, window and ``days_ahead``, with ``sales`` and the non-null features in `TERMS`.

    Calendar and price effects are scaled by the level, so one coefficient fits both slow- and fast-moving items.
    """
    sales, origin, days_ahead, level = (
        F.col(name) for name in (SALES, "origin", "days_ahead", "level")
    )
    origin_features = {
        name: arrays.partial_trailing_mean(sales, origin, days)
        for name, days in ROLLING_MEAN_WINDOWS.items()
    } | {
        "level": F.coalesce(
            arrays.partial_trailing_mean(sales, origin, LEVEL_DAYS), F.lit(0.0)
        ),
        "usual_price": arrays.partial_trailing_mean(F.col(PRICES), origin, LEVEL_DAYS),
    }
    horizon_df = (
        for_each_window(priced_histories.frame, windows)
        .withColumns(origin_features)
        .withColumn(
            "days_ahead", F.explode(F.sequence(F.lit(0), F.col("test_days") - 1))
        )
        .withColumn("day_no", origin + days_ahead)
    )
    price = F.get(PRICES, "day_no")
    usual_price = F.col("usual_price")
    effects = {name: calendar_flags()[name] for name in SCALED_FLAGS}
    effects["price_change"] = F.when(
        (price > 0) & (usual_price > 0), F.least(price / usual_price - 1, F.lit(1.0))
    )
    history_features = {name: F.col(name) for name in ROLLING_MEAN_WINDOWS}
    history_features |= {
        name: F.when(days_ahead < lag, arrays.lag_element(SALES, "day_no", lag))
        for name, lag in HORIZON_SAFE_LAGS.items()
    }
    return join_calendar(
        horizon_df, priced_histories.days, "date", *FLAG_INPUT_COLUMNS, on="day_no"
    ).withColumns(
        {"sales": F.get(SALES, "day_no")}
        | {name: F.coalesce(value, level) for name, value in history_features.items()}
        | {
            f"level_{name}": level * F.coalesce(effect, F.lit(0))
            for name, effect in effects.items()
        }
    )
