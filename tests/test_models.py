"""Tests for models, checked against brute-force reference fits and on held-out data."""

import json
import re
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandprep.models import (
    occurrence,
    price_regression,
    segments,
    selection,
    smoothing,
)
from demandprep.models.hierarchy import compute_hierarchy_errors
from demandprep.models.least_squares import INTERCEPT, Moments, compute_moments_by_group
from demandprep.operators.histories import PRICES, SALES
from demandprep.operators.prices import with_prices
from demandprep.plans.outputs import FEATURES, FOLDS
from demandprep.queries import backtests, common_sql, models, preparation_sql
from demandprep.schemas import DAY_KEY, SERIES_KEY
from demandprep.session import checkpointed
from demandprep.settings import TEST_START, SplitSettings
from tests.support import (
    FIRST_DATE,
    make_calendar_rows,
    make_df,
    make_histories,
    collect_sorted_rows,
    get_scale_dir,
    run_sql_to_pandas,
)

_ = None


@pytest.fixture(params=["odd retailer", "shared tables"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd retailer" else get_scale_dir("sf0.001")


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_smoothing_skips_nulls_and_breaks_ties_by_smallest_alpha(spark):
    fits_df = smoothing.fit_smoothed_levels(
        make_histories(spark, [3, 3, _, 3], [0, _, 8, 8], [_, 1, _, _])
    )
    assert collect_sorted_rows(fits_df.drop("store_id")) == [
        ("0", 3, 0.05, 3, 0),
        ("1", 3, 0.5, 6, np.sqrt(40)),
    ]


def test_croston_intervals_count_every_day_without_sales(spark):
    rates_df = smoothing.compute_croston_rates(
        make_histories(spark, [0, 2, _, -1, 0, 12, 0], [0] * 7)
    )
    with_sales, without_sales = collect_sorted_rows(rates_df.drop("store_id"))
    assert with_sales[1:] == pytest.approx((2, 3, 2.2, 3 / 2.2))
    assert without_sales[1:] == (0, _, _, _)


def test_least_squares_handles_constant_and_collinear_features(spark):
    rows = [(float(x), 2.0 * x, 9.58, 1.0 + 6 * x) for x in range(20)]
    df = make_df(spark, "x double, twice double, fixed double, y double", rows)
    moments_by_group = compute_moments_by_group(
        df, ["x", "twice", "fixed"], "y", F.col("x") < 5
    )
    model = (moments_by_group[True] + moments_by_group[False]).fit()
    assert model.weights == pytest.approx(
        {INTERCEPT: 1, "x": 3, "twice": 1.5, "fixed": 0}
    )
    assert (model.train_rows, model.train_rmse) == pytest.approx((20, 0), abs=1e-5)
    assert Moments.empty(["x"]).fit().train_rmse is None


def test_global_forecast_outperforms_both_baselines(spark, data_dir, tmp_path):
    features = run_sql_to_pandas(data_dir, preparation_sql.MODEL_FEATURE_TABLE)
    forecasts = models.global_demand_forecast(spark, data_dir, str(tmp_path)).toPandas()
    joined = forecasts.merge(
        features[features.date >= TEST_START], on=[*DAY_KEY, "sales"], validate="1:1"
    )
    assert len(joined) == len(forecasts) == (features.date >= TEST_START).sum()
    assert np.isfinite(joined.forecast).all() and (joined.forecast >= 0).all()
    scored = joined.dropna(subset=["sales", "lag_7"])
    metrics = {
        "scored_rows": len(scored),
        "model_rmse": rmse(scored.forecast - scored.sales),
        "lag_7_rmse": rmse(scored.lag_7 - scored.sales),
        "train_mean_rmse": rmse(
            features[features.date < TEST_START].sales.mean() - scored.sales
        ),
    }
    assert metrics["model_rmse"] < min(
        0.9 * metrics["lag_7_rmse"], metrics["train_mean_rmse"]
    )
    assert json.loads(
        (tmp_path / "global_forecast" / "quality.json").read_text()
    ) == pytest.approx(metrics)


def test_sale_probabilities_meet_auc_and_brier_thresholds_on_test_period(
    spark, data_dir, tmp_path
):
    daily_sales = run_sql_to_pandas(
        data_dir, f"FROM ({common_sql.DATED_CELLS}) WHERE sales IS NOT NULL"
    )
    daily_sales["sold"] = daily_sales.sales > 0
    predictions = models.sale_probability(spark, data_dir, str(tmp_path)).toPandas()
    assert (
        len(predictions.merge(daily_sales, validate="1:1"))
        == len(predictions)
        == (daily_sales.date >= TEST_START).sum()
    )
    assert predictions.probability.between(0, 1).all()
    num_sold = predictions.sold.sum()
    num_unsold = (~predictions.sold).sum()
    metrics = {
        "scored_rows": len(predictions),
        "area_under_roc": (
            predictions.probability.rank()[predictions.sold].sum()
            - num_sold * (num_sold + 1) / 2
        )
        / num_sold
        / num_unsold,
        "brier": rmse(predictions.probability - predictions.sold) ** 2,
        "train_share_brier": rmse(
            daily_sales[daily_sales.date < TEST_START].sold.mean() - predictions.sold
        )
        ** 2,
    }
    assert metrics["area_under_roc"] >= 0.75
    assert metrics["brier"] <= 0.85 * metrics["train_share_brier"]
    reported_metrics = json.loads(
        (tmp_path / "sale_probability" / "quality.json").read_text()
    )
    assert reported_metrics == pytest.approx(metrics, abs=1e-3)


def test_occurrence_features_use_only_prior_days(spark):
    common_prefix = [n % 3 or _ for n in range(40)]
    price_columns = {PRICES: F.array_repeat(F.lit(1.0), 42)}
    histories = make_histories(
        spark, common_prefix + [0, 0], common_prefix + [5, 5]
    ).with_columns(price_columns)
    features_df = occurrence.build_occurrence_features(histories).where(
        F.col("date") == FIRST_DATE + timedelta(40)
    )
    assert features_df.count() == 2
    assert features_df.drop("item_id", "sold").distinct().count() == 1


def test_seasonal_factors_reproduce_marginal_totals(spark, data_dir):
    daily_sales = run_sql_to_pandas(
        data_dir, f"FROM ({common_sql.DATED_CELLS}) WHERE sales >= 0"
    )
    daily_sales["holiday"] = daily_sales.event_name_1.notna().astype(int)
    non_holiday_sales = daily_sales[
        (daily_sales.holiday == 0) & (daily_sales.sales > 0)
    ].drop_duplicates(["dept_id", "wday", "month"])
    factors = models.seasonal_factors(spark, data_dir).toPandas()
    weekday_month_counts = non_holiday_sales.dept_id.value_counts()
    assert set(factors.dept_id) == set(
        weekday_month_counts[weekday_month_counts == 7 * 12].index
    )
    for dept, dept_factors in (
        factors.set_index("dimension_value").sort_index().groupby("dept_id")
    ):
        dept_sales = daily_sales[daily_sales.dept_id == dept]
        dimensions = list(dept_factors.groupby("dimension"))
        (base,) = dept_factors.base.unique()
        dept_sales = dept_sales.assign(
            fit=base
            * np.prod(
                [dept_sales[name].map(group.factor) for name, group in dimensions], 0
            )
        )
        for name, group in dimensions:
            margins = dept_sales.groupby(name)
            assert group.factor.mean() == pytest.approx(1)
            assert group.observed.tolist() == margins.size().tolist()
            assert group.units.tolist() == margins.sales.sum().tolist()
            assert group.units.tolist() == pytest.approx(
                margins.fit.sum().tolist(), rel=1e-9
            )


def test_segments_explain_most_of_the_variance(spark, data_dir, tmp_path):
    profiles = (
        run_sql_to_pandas(data_dir, common_sql.PRE_TEST_PROFILE)
        .dropna(subset="cv")
        .set_index(SERIES_KEY)
    )
    features = pd.concat(
        [np.log1p(profiles.mean_sales), profiles.cv, profiles.zero_ratio], axis=1
    )
    actual = (
        models.series_segments(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index(SERIES_KEY)
    )
    z_scores = actual[segments.SCORE_COLUMNS]
    assert len(actual) == len(profiles)
    expected = (features - features.mean()) / features.std()
    assert z_scores.loc[profiles.index].to_numpy() == pytest.approx(expected.to_numpy())
    assert set(actual.segment) == {1, 2, 3, 4, 5, 6}
    residuals = z_scores - z_scores.groupby(actual.segment).transform("mean")
    assert (
        np.square(residuals.to_numpy()).sum()
        <= 0.3 * np.square(z_scores.to_numpy()).sum()
    )
    centroids = pd.read_parquet(tmp_path / "segment_centres").set_index("segment")
    assert centroids.series_count.to_dict() == actual.segment.value_counts().to_dict()


@pytest.mark.parametrize(("distinct", "used"), [(0, 0), (1, 1), (3, 3), (6, 6)])
def test_segmentation_handles_few_distinct_series(spark, distinct, used):
    volumes = list(range(distinct)) + [0] * 200 * bool(distinct)
    rows = [(str(n), "S", float(volume), 1.0, 0.1) for n, volume in enumerate(volumes)]
    schema = "item_id string, store_id string, mean_sales double, cv double, zero_ratio double"
    actual_df = segments.assign_segments(
        segments.compute_z_scores(make_df(spark, schema, rows))
    )
    expected = [(segment + 1, 0, 0) for segment in range(used)]
    assert (
        collect_sorted_rows(actual_df["segment", "cv_score", "zero_score"].distinct())
        == expected
    )


def reference_forecast(history, method, parameter, by_weekday, horizon):
    """Compute a candidate's forecast for the `horizon` days after `history` using pandas."""
    observed = history.dropna()
    positive_sales = history[history > 0]

    def compute_ewma(values):
        return (
            pd.Series(values).ewm(alpha=parameter, adjust=False).mean().iloc[-1]
            if len(values)
            else np.nan
        )

    if method == "moving_average":
        level = observed.tail(int(parameter)).mean()
    elif method == "exponential_smoothing":
        level = compute_ewma(observed)
    else:
        level = (
            compute_ewma(positive_sales)
            / compute_ewma(np.diff(positive_sales.index, prepend=-1))
            * (1 - parameter / 2)
        )
    recent_sales = positive_sales[
        positive_sales.index >= len(history) - selection.SEASON_DAYS
    ]
    weekday_totals = (
        np.bincount((recent_sales.index - len(history)) % 7, recent_sales, 7)
        + selection.SEASON_PRIOR_UNITS
    )
    return np.fmax(level, 0) * np.resize(
        weekday_totals / weekday_totals.mean() if by_weekday else 1.0, horizon
    )


def test_candidate_scores_match_pandas_reference(spark):
    rng = np.random.default_rng(5)
    series = [
        rng.choice([0, 0, 1, 4, -1, _], 230).tolist(),
        [0] * 230,
        [_] * 205 + [2] * 25,
    ]
    split = SplitSettings(
        FIRST_DATE + timedelta(200), FIRST_DATE + timedelta(224), horizon=14, step=12
    )
    histories = make_histories(spark, *series).with_columns(
        {"demand_type": F.lit("any")}
    )
    scores = selection.score_candidates(histories, split).collect()
    assert len(scores) == 2 * sum(
        len(method.parameters) for method in selection.FORECAST_METHODS.values()
    )

    def compute_errors(score, *windows):
        return pd.concat(
            reference_forecast(sales[:start], *score[1:4], end - start)
            - sales[start:end]
            for sales in (pd.Series(values, dtype=float) for values in series)
            for start, end in windows
        ).dropna()

    for score in scores:
        tuning_errors = compute_errors(score, (200, 214), (212, 225))
        held_out_errors = compute_errors(score, (224, 225))
        assert score[4:] == pytest.approx(
            (
                len(tuning_errors),
                rmse(tuning_errors),
                tuning_errors.abs().mean(),
                rmse(held_out_errors),
            )
        )


def test_selection_captures_weekly_seasonality_and_level_shift(spark):
    weekly_sales = [70 if day % 7 == 0 else 7 for day in range(210)]
    level_shift_sales = [100] * 170 + [5] * 40
    demand_type = F.get(
        F.lit(["weekly", "stepped", "unseen"]), F.col("item_id").cast("int")
    )
    histories = make_histories(
        spark, weekly_sales, level_shift_sales, [_] * 210
    ).with_columns({"demand_type": demand_type})
    split = SplitSettings(
        FIRST_DATE + timedelta(182), FIRST_DATE + timedelta(230), horizon=14, step=14
    )
    best_df = selection.select_best_candidates(
        selection.score_candidates(histories, split)
    )
    forecasts = (
        selection.forecast_all_series(histories, best_df, horizon=7)
        .toPandas()
        .sort_values("date")
    )
    forecasts_by_type = dict(list(forecasts.groupby("demand_type")))
    assert forecasts_by_type["weekly"].forecast.tolist() == pytest.approx(
        [70] + [7] * 6, rel=0.15
    )
    assert forecasts_by_type["stepped"].forecast.tolist() == pytest.approx([5] * 7)
    assert forecasts_by_type["unseen"].forecast.tolist() == [0] * 7
    assert SALES not in forecasts


def test_each_series_uses_best_candidate_for_its_demand_type(
    spark, odd_dir, odd_tables, tmp_path
):
    forecasts = models.forecast_model_selection(
        spark, odd_dir, str(tmp_path)
    ).toPandas()
    assert (
        len(forecasts.drop_duplicates(DAY_KEY))
        == len(forecasts)
        == odd_tables.sales.series().count() * 14
    )
    assert forecasts.date.min() == odd_tables.days.last + timedelta(1)
    assert np.isfinite(forecasts.forecast).all() and (forecasts.forecast >= 0).all()
    scores = pd.read_parquet(tmp_path / "candidate_scores")
    assert (scores.groupby("demand_type").scored_rows.nunique() == 1).all()
    selected_scores = (
        forecasts[["demand_type", *selection.CANDIDATE_KEY]]
        .drop_duplicates()
        .merge(scores)
    )
    min_rmse = scores.groupby("demand_type").rmse.min()
    assert selected_scores.set_index("demand_type").rmse.to_dict() == pytest.approx(
        min_rmse.to_dict()
    )
    chosen_models = pd.read_parquet(tmp_path / "chosen_models")
    assert (
        len(chosen_models) == 2
        and (chosen_models.held_out_rmse < 1.02 * chosen_models.baseline_rmse).all()
    )


def test_selects_price_model_for_promotion_driven_demand_without_holdout_leakage(spark):
    weeks = [
        row["wm_yr_wk"]
        for row in make_calendar_rows(FIRST_DATE, FIRST_DATE + timedelta(293))[::7]
    ]
    promo_flags = [
        *(np.random.default_rng(5).random(38) < 0.3),
        True,
        False,
        False,
        True,
    ]
    prices = [
        ("S", "0", week, 1.0 if is_promo else 2.0)
        for week, is_promo in zip(weeks, promo_flags, strict=True)
    ]
    prices = make_df(
        spark,
        "store_id string, item_id string, wm_yr_wk long, sell_price double",
        prices,
    )
    sales = np.repeat(np.where(promo_flags, 30.0, 10.0), 7)
    split = SplitSettings(
        FIRST_DATE + timedelta(224), FIRST_DATE + timedelta(293), horizon=14, step=14
    )

    def run_selection(values):
        histories = make_histories(spark, values).before(FIRST_DATE + timedelta(280))
        histories = histories.with_columns({"demand_type": F.lit("regular")})
        scores_df = selection.score_candidates(histories, split, prices)
        return histories, checkpointed(selection.select_best_candidates(scores_df))

    histories, best_df = run_selection(sales)
    assert best_df.first().method == "price_regression"
    assert best_df.first().baseline_rmse == pytest.approx(
        rmse(sales[266:280] - sales[238:266].mean())
    )
    assert best_df.first().held_out_rmse < best_df.first().baseline_rmse / 2
    forecasts = collect_sorted_rows(
        selection.forecast_all_series(histories, best_df, 14, prices),
        "date",
        "forecast",
    )
    assert [forecast for _, forecast in forecasts] == pytest.approx(sales[280:], abs=4)

    _, perturbed_best_df = run_selection(
        np.where(np.arange(len(sales)) < 266, sales, 500)
    )
    assert (
        perturbed_best_df.first()[:5] == best_df.first()[:5]
        and perturbed_best_df.first().held_out_rmse > 400
    )


def test_price_model_trains_on_every_horizon_before_forecast_origin(spark):
    origin, horizon = 700, 14
    sales = np.random.default_rng(5).poisson(6, 730).astype(float)
    prices_df = make_df(
        spark, "store_id string, item_id string, wm_yr_wk long, sell_price double", []
    )
    histories = make_histories(spark, sales).with_columns(
        {"demand_type": F.lit("regular")}
    )
    priced_histories = with_prices(
        histories, prices_df, carry_forward=True
    ).checkpointed()
    assert (
        price_regression.fit(priced_histories, origin, horizon)["regular"].train_rows
        == origin - horizon
    )


def test_hierarchy_errors_match_hand_computed_values(spark):
    # Over 28 training days, one series alternates 1 and 3 units at price 1, the other 4 and 0 at price 3.
    histories = make_histories(spark, [1, 3] * 14 + [4, 7], [4, 0] * 14 + [4, 0])
    price = F.when(F.col("item_id") == "0", 1.0).otherwise(3.0)
    hierarchy_columns = {"cat_id": F.lit("C"), "dept_id": F.lit("D")}
    histories = histories.with_columns(
        hierarchy_columns | {PRICES: F.array_repeat(price, 30)}
    )
    split = SplitSettings(
        FIRST_DATE + timedelta(28), FIRST_DATE + timedelta(29), horizon=2, step=2
    )
    errors = {
        row[1:3]: row[3:]
        for row in compute_hierarchy_errors(histories, split).collect()
    }

    # Absolute daily differences are 2 and 4, and 2 for the total. Revenues are 56 and 168, so the weights are 1:3.
    assert len(errors) == 24
    assert errors["item", "lag_14"] == pytest.approx(
        (2, 224, ((9 + 16) / 2) ** 0.5 / 2 / 4)
    )
    assert errors["item", "rolling_28"] == pytest.approx(
        (2, 224, (((4 + 25) / 2) ** 0.5 / 2 + 3 / 2) / 4)
    )
    assert errors["all", "lag_14"] == pytest.approx((1, 224, ((9 + 16) / 2) ** 0.5 / 2))
    assert errors["store_dept", "rolling_28"] == pytest.approx(
        (1, 224, ((16 + 9) / 2) ** 0.5 / 2)
    )


def test_levels_above_item_are_rolled_up_from_department_totals(spark, odd_dir, capsys):
    backtests.hierarchy_forecast_error(spark, odd_dir).explain()
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    assert "keys=[state_id, store_id, cat_id, dept_id, start]" in plan
    assert "hashpartitioning(item_id, level" not in plan
