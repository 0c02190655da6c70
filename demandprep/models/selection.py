"""Select a forecasting method per demand type on a sample, then apply it to every series."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.functions import arrays
from demandprep.functions.numeric import mae, rmse
from demandprep.models import price_regression
from demandprep.models.smoothing import smooth_exponentially, smooth_croston
from demandprep.operators.folds import FoldWindow, for_each_window, windows_with_data
from demandprep.operators.histories import SALES, Histories
from demandprep.operators.prices import with_prices
from demandprep.operators.tables import record, union_all
from demandprep.schemas import SERIES_KEY
from demandprep.settings import SplitSettings

DAYS_PER_WEEK = 7
# Weekday factors are estimated on the last 26 weeks and shrunk toward 1 by adding a pseudo-count to each weekday.
SEASON_DAYS = 26 * DAYS_PER_WEEK
SEASON_PRIOR_UNITS = 10.0


@dataclass(frozen=True)
class ForecastMethod:
    """A level estimator, ``level(history, parameter)``, and its hyperparameter grid."""

    level: Callable[[Column, Column], Column]
    parameters: Sequence[float]


def _last_n_reversed(values: Column, days: Column) -> Column:
    """Return the last ``days`` elements, newest first."""
    return F.slice(F.reverse(values), 1, days.cast("int"))


def _moving_average(history: Column, days: Column) -> Column:
    return arrays.mean_non_null(_last_n_reversed(F.array_compact(history), days))


def _smoothed_level(history: Column, alpha: Column) -> Column:
    return smooth_exponentially(F.array_compact(history), alpha)


def _croston_sba_rate(history: Column, alpha: Column) -> Column:
    """Return Croston's demand rate with the Syntetos-Boylan (SBA) bias correction."""
    return smooth_croston(history, alpha)["daily_rate"] * (1 - alpha / 2)


FORECAST_METHODS = {
    "moving_average": ForecastMethod(_moving_average, (7, 28, 56, 112)),
    "exponential_smoothing": ForecastMethod(_smoothed_level, (0.02, 0.05, 0.1, 0.3)),
    "intermittent_smoothing": ForecastMethod(_croston_sba_rate, (0.05, 0.1, 0.2)),
}
CANDIDATE_KEY = ["method", "parameter", "by_weekday"]
# The 28-day moving average is both the baseline and the fallback when no candidate could be scored.
DEFAULT_CANDIDATE = {"method": "moving_average", "parameter": 28.0, "by_weekday": False}
# The regression has no hyperparameter. Use 0 as a placeholder, since fillna would replace a null with the default.
PRICE_CANDIDATE = {
    "method": price_regression.METHOD,
    "parameter": 0.0,
    "by_weekday": True,
}


def score_candidates(
    sample: Histories,
    split: SplitSettings,
    prices_df: DataFrame | None = None,
    methods: Mapping[str, ForecastMethod] = FORECAST_METHODS,
) -> DataFrame:
    """Backtest every candidate per ``demand_type``, including `price_regression` if ``prices_df`` is given.

    Each fold is fitted only on days before its test period. If several folds have data, the last is held
    out and contributes only to ``held_out_rmse``, so it cannot leak into model selection.
    """
    windows = [
        window for window in windows_with_data(sample.days, split) if window.origin > 0
    ]
    backtest_dfs = [_backtest_level_candidates(sample, windows, methods)]
    if prices_df is not None and windows:
        priced_histories = with_prices(
            sample, prices_df, carry_forward=True
        ).checkpointed()
        models = price_regression.fit(
            priced_histories, windows[0].origin, split.horizon
        )
        candidate_columns = {
            name: F.lit(value) for name, value in PRICE_CANDIDATE.items()
        }
        features_df = price_regression.build_horizon_features(priced_histories, windows)
        backtest_dfs.append(
            features_df.withColumns(
                candidate_columns | {"forecast": price_regression.forecast(models)}
            )
        )

    error = F.col("forecast") - F.col("sales")
    is_held_out = F.col("window_no") == max(1, len(windows) - 1)
    tuning_error = F.when(~is_held_out, error)
    return (
        union_all(
            df["demand_type", *CANDIDATE_KEY, "window_no", "forecast", "sales"]
            for df in backtest_dfs
        )
        .groupBy("demand_type", *CANDIDATE_KEY)
        .agg(
            F.count(tuning_error).alias("scored_rows"),
            rmse(tuning_error).alias("rmse"),
            mae(tuning_error).alias("mae"),
            rmse(F.when(is_held_out, error)).alias("held_out_rmse"),
        )
        .filter(F.col("scored_rows") > 0)
    )


def select_best_candidates(scores_df: DataFrame) -> DataFrame:
    """Select the candidate with the lowest ``tuning_rmse`` per demand type, breaking ties by candidate key.

    Also returns its ``held_out_rmse`` and ``baseline_rmse``, the held-out RMSE of the 28-day moving average.
    """
    best = F.min(
        F.struct(
            F.round("rmse", 9).alias("tuning_rmse"), *CANDIDATE_KEY, "held_out_rmse"
        )
    )
    baseline = F.max(
        F.when(
            F.struct(*CANDIDATE_KEY) == record(**DEFAULT_CANDIDATE),
            F.col("held_out_rmse"),
        )
    )
    best_df = scores_df.groupBy("demand_type").agg(
        best.alias("best"), baseline.alias("baseline_rmse")
    )
    return best_df.select("demand_type", "best.*", "baseline_rmse")


def forecast_all_series(
    histories: Histories,
    best_df: DataFrame,
    horizon: int,
    prices_df: DataFrame | None = None,
    methods: Mapping[str, ForecastMethod] = FORECAST_METHODS,
) -> DataFrame:
    """Refit each demand type's best candidate on the full history of its series and forecast ``horizon`` days.

    ``best_df`` has one row per demand type. ``prices_df`` is required if it was used for scoring.
    """
    assigned_df = histories.frame.join(
        F.broadcast(best_df), "demand_type", "left"
    ).fillna(DEFAULT_CANDIDATE)
    uses_prices = F.col("method") == price_regression.METHOD
    forecast_dfs = [
        assigned_df.filter(~uses_prices)
        .withColumn("level", _estimate_level(F.col(SALES), methods))
        .withColumn("weekday_factors", _weekday_factors(F.col(SALES)))
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .withColumn("forecast", _forecast())
    ]
    if not best_df.filter(uses_prices).isEmpty():
        days = histories.days
        extended = histories.transform(lambda _: assigned_df.filter(uses_prices))
        extended = extended.over(
            days.between(days.first, days.last + timedelta(horizon))
        )
        priced_histories = with_prices(
            extended, prices_df, carry_forward=True
        ).checkpointed()
        models = price_regression.fit(priced_histories, len(days), horizon)
        features_df = price_regression.build_horizon_features(
            priced_histories, [FoldWindow(0, len(days), horizon)]
        )
        forecast_dfs.append(
            features_df.withColumn("forecast", price_regression.forecast(models))
        )
    columns = [
        *SERIES_KEY,
        histories.days.date_at(F.col("days_ahead") + len(histories.days)).alias("date"),
        (F.col("days_ahead") + 1).alias("horizon_day"),
        *(
            "forecast",
            "demand_type",
            *CANDIDATE_KEY,
            "tuning_rmse",
            "held_out_rmse",
            "baseline_rmse",
        ),
    ]
    return union_all(df.select(*columns) for df in forecast_dfs)


def _backtest_level_candidates(
    sample: Histories,
    windows: Sequence[FoldWindow],
    methods: Mapping[str, ForecastMethod],
) -> DataFrame:
    grid = [
        record(method=n, parameter=float(p))
        for n, m in methods.items()
        for p in m.parameters
    ]
    return (
        for_each_window(sample.frame, windows)
        .select(
            "demand_type",
            "window_no",
            F.slice(SALES, 1, "origin").alias("history"),
            F.slice(SALES, F.col("origin") + 1, "test_days").alias("actual"),
        )
        .withColumn("weekday_factors", _weekday_factors(F.col("history")))
        .select("*", F.inline(F.array(*grid)))
        .withColumn("level", _estimate_level(F.col("history"), methods))
        .withColumn("by_weekday", F.explode(F.lit([False, True])))
        .select("*", F.posexplode("actual").alias("days_ahead", "sales"))
        .withColumn("forecast", _forecast())
    )


def _estimate_level(history: Column, methods: Mapping[str, ForecastMethod]) -> Column:
    """Estimate daily demand using the row's ``method`` and ``parameter``; 0 if there is no usable history."""
    levels = (
        F.when(F.col("method") == name, method.level(history, F.col("parameter")))
        for name, method in methods.items()
    )
    return F.greatest(F.coalesce(*levels), F.lit(0.0))


def _weekday_factors(history: Column) -> Column:
    """Return the weekday factors for the seven days after the history, normalized to a mean of 1."""

    def sum_by_weekday(reversed_history: Column) -> Column:
        def sum_weekday_units(days_ahead: Column) -> Column:
            same_weekday = F.filter(
                reversed_history,
                lambda value, index: ((index + 1 + days_ahead) % DAYS_PER_WEEK == 0)
                & (value > 0),
            )
            return arrays.sum_non_null(same_weekday) + SEASON_PRIOR_UNITS

        return F.transform(
            F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)), sum_weekday_units
        )

    return arrays.let(
        arrays.let(_last_n_reversed(history, F.lit(SEASON_DAYS)), sum_by_weekday),
        lambda totals: F.transform(
            totals, lambda units: units * DAYS_PER_WEEK / arrays.sum_non_null(totals)
        ),
    )


def _forecast() -> Column:
    factor = F.get("weekday_factors", F.col("days_ahead") % DAYS_PER_WEEK)
    return F.col("level") * F.when(F.col("by_weekday"), factor).otherwise(1.0)
