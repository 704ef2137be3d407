"""Tests that batched seasonal ARIMA matches per-SKU fitting, using synthetic sales."""

import numpy as np
import pandas as pd
import pytest

from replenish.models import time_series
from replenish.models.time_series import SeasonalArima
from tests.helpers import table


def history(n_train, scale=1.0):
    """Return synthetic columns for one SKU, with date gaps, and its training row count."""
    rng = np.random.RandomState(n_train)
    day = rng.choice([1, 2, 9], n_train + 5, p=[0.9, 0.07, 0.03]).cumsum()
    calendar = {"day": day, "day_of_week": day % 7, "is_sale_season": day // 30 % 2}
    return {**calendar, "units_sold": scale * rng.poisson(20 + day % 7)}, n_train


@pytest.mark.parametrize("days_per_pass", [300, 40_000])
def test_batched_predictions_equal_per_sku_predictions(monkeypatch, days_per_pass):
    monkeypatch.setattr(time_series, "_DAYS_PER_PASS", days_per_pass)
    model = SeasonalArima()
    skus = [*map(history, (1, 2, 9, 64, 129)), history(400, 1e12), history(40, 0.0)]
    for (columns, n_train), batched_predictions in zip(
        skus, model.predict_series(skus), strict=True
    ):
        pdf = pd.DataFrame(columns)
        assert list(batched_predictions) == list(
            model.predict(pdf[:n_train], pdf[n_train:], [])
        )
    assert list(model.predict_series([])) == []


def test_pass_count_does_not_grow_with_sku_count(monkeypatch):
    original_one_step_errors = time_series._one_step_errors
    call_shapes = []

    def one_step_errors_spy(series, coefficients):
        call_shapes.append(series.shape)
        return original_one_step_errors(series, coefficients)

    monkeypatch.setattr(time_series, "_one_step_errors", one_step_errors_spy)
    assert (
        len(list(SeasonalArima().predict_series([*map(history, range(100, 160))])))
        == 60
    )
    assert len(call_shapes) <= SeasonalArima.max_steps + 2


def test_one_step_errors_recover_simulated_shocks():
    ar, ma, seasonal_ar, seasonal_ma = coefficients = np.array([0.6, -0.9, 0.3, -0.99])
    shocks, diffs, series = np.zeros((3, 91))
    shocks[8:] = np.random.RandomState(0).normal(size=83)
    for t in range(8, 91):
        ma_term = (
            shocks[t]
            + ma * shocks[t - 1]
            + seasonal_ma * (shocks[t - 7] + ma * shocks[t - 8])
        )
        ar_term = ar * diffs[t - 1] + seasonal_ar * (diffs[t - 7] - ar * diffs[t - 8])
        diffs[t] = ma_term + ar_term
        series[t] = series[t - 7] + diffs[t]
    errors = time_series._one_step_errors(
        series[:, None, None], coefficients[:, None, None]
    )
    assert errors.ravel() == pytest.approx(shocks, abs=1e-10)
