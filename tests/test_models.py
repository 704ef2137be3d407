"""Tests for the forecasting models: holdout accuracy, determinism and edge-case series."""

import dataclasses
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from replenish.models.pooled import pooled_forest_forecast
from replenish.models.time_series import ChangepointTrend, SeasonalArima
from replenish.operators.backtest import evaluate_forecasts, time_ordered_split
from replenish.operators.features import build_features
from tests.helpers import day, collect_sorted, make_sales_rows, table, make_weekly_units


def make_noisy_units(n_days, seed):
    rng = random.Random(seed)
    return [units + rng.randrange(30) for units in make_weekly_units(n_days)]


def make_train_test_split(spark, rows):
    return time_ordered_split(build_features(table(spark, rows)))


def test_pooled_forest_is_deterministic_and_has_no_test_set_leakage(spark):
    def run_forecast(last_units):
        rows = make_sales_rows("long", [*make_noisy_units(199, 7), last_units])
        rows += make_sales_rows("new", [*make_weekly_units(30), last_units])
        forecasts_df = pooled_forest_forecast(
            make_train_test_split(spark, rows), n_trees=5, max_depth=3
        )
        return collect_sorted(forecasts_df, "sku_id", "date", "prediction")

    forecasts = run_forecast(100)
    assert [sku for sku, _, _ in forecasts] == ["long"] * 25 + ["new"]
    assert forecasts == run_forecast(90_000)


def test_pooled_forest_requires_only_one_training_row(spark):
    assert pooled_forest_forecast(
        make_train_test_split(spark, make_sales_rows("new", [4] * 31))
    ).isEmpty()
    forecasts_df = pooled_forest_forecast(
        make_train_test_split(spark, make_sales_rows("new", [4] * 32))
    )
    assert collect_sorted(forecasts_df, "prediction") == [(4.0,)]


def test_pooled_forest_uses_bagging_regardless_of_training_size(spark, monkeypatch):
    original_fit = RandomForestRegressor.fit
    captured_params = []

    def spy_fit(estimator, train_df):
        captured_params.append(
            {p.name: value for p, value in estimator.extractParamMap().items()}
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    for n_days in (64, 65):
        pooled_forest_forecast(
            make_train_test_split(
                spark, make_sales_rows("a", make_noisy_units(n_days, 1))
            ),
            max_depth=1,
        )
    assert captured_params[0] == captured_params[1] and captured_params[0]["bootstrap"]


def make_pandas_df(units, keep=slice(None)):
    days = np.arange(len(units))
    calendar_features = {
        "day": days,
        "day_of_week": days % 7,
        "is_sale_season": 0,
        "promo_strength": 0.0,
    }
    return pd.DataFrame({**calendar_features, "units_sold": units})[keep]


def holdout_rmse(model, pdf, n_test):
    predictions = model.predict(pdf[:-n_test], pdf[-n_test:], [])
    return np.sqrt(np.square(predictions - pdf.units_sold[-n_test:]).mean())


def test_seasonal_arima_reaches_noise_floor_on_simulated_sarima_series():
    rng = np.random.default_rng(8)
    shocks = rng.normal(size=1500)
    units = np.zeros(1500)
    for t in range(8, 1500):
        seasonal_diff = (
            0.8 * (units[t - 1] - units[t - 8]) + shocks[t] - 0.4 * shocks[t - 7]
        )
        units[t] = units[t - 7] + seasonal_diff
    assert (
        holdout_rmse(SeasonalArima(), make_pandas_df(units), 400)
        < 1.03 * shocks[-400:].std()
    )
    assert holdout_rmse(SeasonalArima(max_steps=0), make_pandas_df(units), 400) > 1.3
    weekdays_pdf = make_pandas_df(
        units + np.arange(1500) % 7 * 50, keep=np.arange(1500) % 7 < 5
    )
    assert holdout_rmse(SeasonalArima(), weekdays_pdf, 300) < 1.3


def test_changepoint_model_extrapolates_latest_trend():
    days = np.arange(900)
    units = 300 + 0.5 * days - 0.9 * np.maximum(days - 450, 0) + 20 * (days % 7 == 6)
    units += 30 * np.sin(2 * np.pi * days / 365.25) + np.random.default_rng(9).normal(
        0, 3, 900
    )
    model = ChangepointTrend()
    assert holdout_rmse(model, make_pandas_df(units), 90) < 6
    assert (
        holdout_rmse(
            dataclasses.replace(model, n_changepoints=0), make_pandas_df(units), 90
        )
        > 50
    )


def test_yearly_seasonality_does_not_require_full_year_of_history():
    units = 100 + 40 * np.sin(2 * np.pi * np.arange(460) / 365.25)
    pdf = make_pandas_df(units + np.random.default_rng(1).normal(0, 1, 460))
    forecasts = [
        ChangepointTrend().predict(pdf[:n], pdf[370:], []) for n in range(364, 369)
    ]
    assert np.abs(np.diff(forecasts, axis=0)).max() < 1
    assert np.abs(forecasts[0] - units[370:]).max() < 5


@pytest.mark.parametrize("model", [SeasonalArima, ChangepointTrend])
def test_promotion_strength_is_used_only_when_enabled(model):
    strength = np.random.default_rng(2).random(200)
    pdf = make_pandas_df(50 + 100 * strength)
    promo_pdf = pdf.assign(promo_strength=strength)
    assert holdout_rmse(model(), promo_pdf, 30) == holdout_rmse(model(), pdf, 30) > 20
    assert holdout_rmse(model(use_promotions=True), promo_pdf, 30) < 1
