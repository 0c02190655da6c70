"""Linear demand models on the prepared features, pooled over all series."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from demandprep.functions.numeric import mae, rmse
from demandprep.models.least_squares import (
    INTERCEPT,
    LinearModel,
    Moments,
    compute_moments_by_group,
    predict,
)
from demandprep.models.quality import report_metrics
from demandprep.operators.folds import TEST, assign_folds, place_in_folds
from demandprep.operators.tables import with_pushdown_barrier
from demandprep.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    PREDICTORS,
    SERIES_KEY,
    STRING,
    build_schema,
)
from demandprep.session import create_small_df
from demandprep.settings import LAGS
from demandprep.sources.formats import json_scan, json_sink, write_and_reload
from demandprep.sources.storage import Location

WEIGHTS_SCHEMA = build_schema(term=STRING, weight=DOUBLE)
FOLD_WEIGHTS_SCHEMA = build_schema(fold=INT, term=STRING, weight=DOUBLE)
FOLD_MODELS_SCHEMA = build_schema(fold=INT, weights=ArrayType(DOUBLE))
FOLD_FITS_SCHEMA = build_schema(fold=INT, train_rows=BIGINT, train_rmse=DOUBLE)


def fit_per_fold(features_df: DataFrame, folds_df: DataFrame) -> dict[int, LinearModel]:
    """Regress sales on the eleven predictors for every fold, in a single pass over the complete rows.

    Training sets are nested, so each fold's moments are a running total over ``first_train_fold``.
    """
    train_df = place_in_folds(_drop_incomplete_rows(features_df), folds_df).dropna(
        subset=["first_train_fold"]
    )
    incremental_moments = compute_moments_by_group(
        train_df, PREDICTORS, "sales", "first_train_fold"
    )
    cumulative_moments = Moments.empty(PREDICTORS)
    models = {}
    for (fold,) in sorted(folds_df.select("fold").collect()):
        cumulative_moments += incremental_moments.get(fold, Moments.empty(PREDICTORS))
        models[fold] = cumulative_moments.fit()
    return models


def write_fold_weights(models: dict[int, LinearModel], location: Location) -> None:
    """Write the model weights as JSON, one record per fold and term."""
    rows = [
        (fold, *term_weight)
        for fold, model in models.items()
        for term_weight in model.weights.items()
    ]
    json_sink(
        create_small_df(location.spark, rows, FOLD_WEIGHTS_SCHEMA).coalesce(1),
        location.path,
    )


def score_per_fold(
    models: dict[int, LinearModel], features_df: DataFrame, folds_df: DataFrame
) -> DataFrame:
    """Return each fold's training RMSE, and its RMSE and MAE on the complete rows of its test period."""
    spark = features_df.sparkSession
    terms = [INTERCEPT, *PREDICTORS]
    weights = [
        (fold, [model.weights.get(term) for term in terms])
        for fold, model in models.items()
    ]
    prediction = predict(
        {term: F.get("weights", position) for position, term in enumerate(terms)}
    )
    test_metrics_df = (
        assign_folds(_drop_incomplete_rows(features_df), folds_df, roles=[TEST])
        .join(F.broadcast(create_small_df(spark, weights, FOLD_MODELS_SCHEMA)), "fold")
        .withColumn("error", prediction - F.col("sales"))
        .groupBy("fold")
        .agg(
            F.count("*").alias("test_rows"),
            rmse(F.col("error")).alias("test_rmse"),
            mae(F.col("error")).alias("test_mae"),
        )
    )
    train_metrics = [
        (fold, model.train_rows, model.train_rmse) for fold, model in models.items()
    ]
    return (
        create_small_df(spark, train_metrics, FOLD_FITS_SCHEMA)
        .join(test_metrics_df, "fold", "left")
        .fillna({"test_rows": 0})
        .select(
            "fold", "train_rows", "test_rows", "train_rmse", "test_rmse", "test_mae"
        )
    )


def forecast_terms() -> dict[str, Column]:
    """Build the feature columns of the global forecast model, which are defined for every row.

    Missing lag and rolling features are imputed with the row's best available sales level. Calendar
    flags are multiplied by that level, so one weight fits both low- and high-volume series.
    """
    known_level = F.coalesce("rolling_28", "rolling_7", *LAGS)
    level = F.coalesce(known_level, F.lit(0.0))
    imputed = {
        f"filled_{name}": F.coalesce(name, level) for name in ("rolling_7", *LAGS)
    }
    interactions = {
        f"level_{name}": level * F.col(name)
        for name in ("is_weekend", "is_holiday", "snap")
    }
    return {
        "level": level,
        "no_level": known_level.isNull().cast("int"),
        **imputed,
        **interactions,
    }


def train_global_forecast(
    features_df: DataFrame, cutoff: date, folder: Location
) -> float | None:
    """Fit and save one model on all rows with non-null sales before ``cutoff``; return their mean sales."""
    terms = forecast_terms()
    train_df = (
        features_df.filter(F.col("date") < cutoff)
        .dropna(subset=["sales"])
        .withColumns(terms)
    )
    moments_by_group = compute_moments_by_group(
        train_df, list(terms), "sales", F.lit(True)
    )
    moments = sum(moments_by_group.values(), Moments.empty(list(terms)))
    weights_df = create_small_df(
        folder.spark, moments.fit().weights.items(), WEIGHTS_SCHEMA
    )
    json_sink(weights_df.coalesce(1), (folder / "model").path)
    return moments.target_mean


def global_forecast(features_df: DataFrame, folder: Location) -> DataFrame:
    """Apply the saved model to every row, then write and return the forecasts."""
    weights = dict(
        json_scan(folder.spark, (folder / "model").path, WEIGHTS_SCHEMA).collect()
    )
    forecast = F.greatest(predict(weights), F.lit(0.0)).alias("forecast")
    forecasts_df = features_df.withColumns(forecast_terms()).select(
        "date", *SERIES_KEY, "sales", forecast, "lag_7"
    )
    return write_and_reload(forecasts_df, (folder / "forecasts").path)


def report_forecast_errors(
    forecasts_df: DataFrame, train_mean: float | None, folder: Location
) -> dict:
    """Save, log and return the RMSE of the model and of the 7-day lag and training mean baselines."""
    sales = F.col("sales")
    metrics_df = forecasts_df.dropna(subset=["sales", "lag_7"]).agg(
        F.count("*").alias("scored_rows"),
        rmse(F.col("forecast") - sales).alias("model_rmse"),
        rmse(F.col("lag_7") - sales).alias("lag_7_rmse"),
        rmse(F.lit(train_mean) - sales).alias("train_mean_rmse"),
    )
    return report_metrics(metrics_df.first().asDict(), folder)


def _drop_incomplete_rows(features_df: DataFrame) -> DataFrame:
    """Select the date, sales and predictor columns, dropping rows where any of them is missing."""
    return with_pushdown_barrier(
        features_df.select("date", "sales", *PREDICTORS)
    ).dropna()
