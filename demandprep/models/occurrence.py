"""Logistic regression for the probability that a series has any sales on a given day.

Every feature is a flag or a binned rate, so Spark can aggregate any number of training rows into a
bounded table of distinct combinations in one pass. The iterative fit runs on that table, weighted by count.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.functions import arrays
from demandprep.models.quality import report_metrics
from demandprep.operators.features import FLAG_INPUT_COLUMNS, calendar_flags
from demandprep.operators.histories import SALES, Histories
from demandprep.operators.tables import named
from demandprep.schemas import SERIES_KEY
from demandprep.session import checkpointed
from demandprep.sources.formats import write_and_reload
from demandprep.sources.storage import Location

# Lookback windows for measuring the fraction of days on which a series had sales.
LOOKBACK_DAYS = {"last_week": 7, "last_month": 28, "last_half_year": 182}
FLAG_COLUMNS = ["is_weekend", "snap", "priced", "dormant"]
LOG_ODDS_STEP = 0.5


def build_occurrence_features(
    priced_histories: Histories, since: date | None = None
) -> DataFrame:
    """Build the ``sold`` label and the features known the day before, for each series-day with non-null sales."""
    cumulative_counts = {
        "sold_so_far": arrays.prefix_counts(F.col(SALES), lambda value: value > 0),
        "missing_so_far": arrays.prefix_counts(F.col(SALES), F.isnull),
    }

    def count_in_window(count_col: str, days: int) -> Column:
        return F.expr(
            f"{count_col}[day_no] - {count_col}[greatest(day_no - {days}, 0)]"
        )

    def count_observed_days(days: int) -> Column:
        return F.least("day_no", F.lit(days)) - count_in_window("missing_so_far", days)

    def compute_log_odds(days: int) -> Column:
        sale_days = count_in_window("sold_so_far", days)
        odds = (sale_days + 0.5) / (count_observed_days(days) - sale_days + 0.5)
        return F.rint(F.log(odds) / LOG_ODDS_STEP) * LOG_ODDS_STEP

    month_days = LOOKBACK_DAYS["last_month"]
    features = {
        name: compute_log_odds(days) for name, days in LOOKBACK_DAYS.items()
    } | calendar_flags()
    features["priced"] = F.isnotnull("sell_price")
    features["dormant"] = (count_in_window("sold_so_far", month_days) == 0) & (
        count_observed_days(month_days) > 0
    )
    daily_df = (
        priced_histories.with_columns(cumulative_counts)
        .daily(*FLAG_INPUT_COLUMNS, since=since)
        .dropna(subset=["sales"])
    )
    return daily_df.select(
        "date", *SERIES_KEY, (F.col("sales") > 0).alias("sold"), *named(features)
    )


def train_sale_probability_model(features_df: DataFrame, folder: Location) -> float:
    """Fit and save the model; return the fraction of training rows with a sale."""
    counts_df = checkpointed(
        features_df.groupBy("sold", *LOOKBACK_DAYS, *FLAG_COLUMNS).count()
    )
    train_df = counts_df.select(_label(), _features(), "count")
    model = LogisticRegression(weightCol="count", regParam=1e-6, tol=1e-4).fit(train_df)
    model.write().overwrite().save((folder / "model").path)
    return train_df.agg(
        F.sum(F.col("label") * F.col("count")) / F.sum("count")
    ).first()[0]


def predict_sale_probabilities(features_df: DataFrame, folder: Location) -> DataFrame:
    """Apply the saved model, then write and return the sale ``probability`` for each series-day."""
    model = (
        LogisticRegressionModel.read()
        .session(folder.spark)
        .load((folder / "model").path)
    )
    probability = vector_to_array("probability")[1].alias("probability")
    scored_df = model.transform(features_df.select("*", _features()))
    return write_and_reload(
        scored_df.select("date", *SERIES_KEY, "sold", probability),
        (folder / "predictions").path,
    )


def report_probability_metrics(
    predictions_df: DataFrame, train_positive_rate: float, folder: Location
) -> dict:
    """Save, log and return the ROC AUC and the Brier scores of the model and a constant-rate baseline."""
    labelled_df = predictions_df.select(_label(), "probability")
    label = F.col("label")
    metrics = labelled_df.agg(
        F.count("*").alias("scored_rows"),
        F.avg(F.pow(F.col("probability") - label, 2)).alias("brier"),
        F.avg(F.pow(train_positive_rate - label, 2)).alias("train_share_brier"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(labelled_df) if metrics.scored_rows else None
    return report_metrics(metrics.asDict() | {"area_under_roc": auc}, folder)


def _label() -> Column:
    return F.col("sold").cast("double").alias("label")


def _features() -> Column:
    feature_cols = (
        F.col(name).cast("double") for name in (*LOOKBACK_DAYS, *FLAG_COLUMNS)
    )
    return array_to_vector(F.array(*feature_cols)).alias("features")
