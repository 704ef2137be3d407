"""Classical time-series models to backtest against the tree models with ``ensembles.backtest``.

By default they use the same calendar features as the tree models, so rankings reflect the models
rather than their inputs. ``use_promotions`` adds the promotion strength as a regressor.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

_WEEKLY_PERIOD = 7
_YEARLY_PERIOD = 365.25
# Series are fitted in batches of up to this many total days to limit memory use per task.
_DAYS_PER_PASS = 40_000


@dataclass(frozen=True)
class SeasonalArima:
    """Regression on weekday and sale effects with ARIMA(1,0,1)(1,1,1) errors of period 7.

    The coefficients minimize the squared one-step errors of the training rows (Box-Jenkins
    conditional sum of squares). They are then held fixed to predict the test rows one step ahead,
    matching how the tree models are evaluated.
    """

    max_steps: int = 30
    use_promotions: bool = False
    name: str = "SeasonalARIMA"

    def predict(
        self, train: pd.DataFrame, test: pd.DataFrame, features: list[str]
    ) -> np.ndarray:
        columns = {
            name: values.to_numpy() for name, values in pd.concat([train, test]).items()
        }
        return next(self.predict_series([(columns, len(train))]))

    def predict_series(
        self, skus: Sequence[tuple[Mapping[str, np.ndarray], int]]
    ) -> Iterator[np.ndarray]:
        """Yield the same result as ``predict`` for each SKU's ``(columns, n_train)`` pair."""
        series, train_indices, test_indices = [], [], []
        for columns, n_train in skus:
            units = columns["units_sold"]
            regressors = _build_calendar_regressors(columns, self.use_promotions)
            centered = units - units[:n_train].mean()
            residuals = (
                centered
                - regressors
                @ np.linalg.lstsq(regressors[:n_train], centered[:n_train])[0]
            )
            # Forward-fill missing days so that lag 7 is always the same weekday.
            # Whole missing weeks do not need filling.
            steps = (np.diff(columns["day"]) - 1) % _WEEKLY_PERIOD + 1
            positions = np.append(0, steps.cumsum())
            series.append(residuals.repeat(np.append(steps, 1)))
            train_indices.append(positions[:n_train])
            test_indices.append(positions[n_train:])

        test_errors = {}
        for batch in _bucket_by_length([len(values) for values in series]):
            padded = np.zeros(
                (_round_up_to_weeks(len(series[batch[0]])), 1, len(batch))
            )
            train_mask = np.zeros_like(padded)
            for i, sku in enumerate(batch):
                padded[: len(series[sku]), 0, i] = series[sku]
                train_mask[train_indices[sku], 0, i] = 1
            train_end = _round_up_to_weeks(
                max(train_indices[sku][-1] for sku in batch) + 1
            )
            errors = _one_step_errors(
                padded, self._fit(padded[:train_end], train_mask[:train_end])[:, None]
            )
            test_errors |= {
                sku: errors[test_indices[sku], 0, i] for i, sku in enumerate(batch)
            }
        for sku, (columns, n_train) in enumerate(skus):
            yield columns["units_sold"][n_train:] - test_errors[sku]

    def _fit(self, series: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
        """Fit the coefficients by Gauss-Newton, keeping the model stationary and invertible.

        The last axis of each array indexes SKUs. A SKU leaves the active set once it converges.
        """
        active = np.arange(series.shape[-1])
        coefficients = np.tile([[0.5], [-0.2], [0.0], [-0.8]], len(active))
        step_lengths = np.array([0, 1, 1 / 2, 1 / 4, 1 / 16, 1 / 64])[:, None]
        errors = _one_step_errors(series, coefficients[:, None])
        for _ in range(self.max_steps):
            current = coefficients[:, active]
            direction = _gauss_newton_direction(errors, train_mask, current)
            candidates = (current[:, None] + step_lengths * direction[:, None]).clip(
                -0.99, 0.99
            )
            errors = _one_step_errors(series, candidates)
            masked_errors = errors * train_mask
            loss = np.square(masked_errors, out=masked_errors).sum(axis=0)
            best_step = loss.argmin(axis=0)
            coefficients[:, active] = candidates[:, best_step, np.arange(len(active))]
            (unconverged,) = np.nonzero(loss.min(axis=0) < loss[0] * (1 - 1e-6))
            if not len(unconverged):
                break
            errors = errors.reshape(len(errors), 1, -1)
            errors = errors.take(
                best_step[unconverged] * len(active) + unconverged, axis=2
            )
            series = series.take(unconverged, axis=2)
            train_mask = train_mask.take(unconverged, axis=2)
            active = active[unconverged]
        return coefficients


def _round_up_to_weeks(n_days: int) -> int:
    return n_days + -n_days % _WEEKLY_PERIOD


def _bucket_by_length(lengths: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield batches of series indices, longest series first."""
    remaining = np.argsort(lengths)[::-1]
    while len(remaining):
        batch, remaining = np.split(
            remaining, [max(1, _DAYS_PER_PASS // lengths[remaining[0]])]
        )
        yield batch


def _gauss_newton_direction(
    errors: np.ndarray, train_mask: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return each SKU's least-squares update for the coefficients not held at a bound."""
    # The derivative of the errors with respect to a coefficient is, up to sign, the lagged errors
    # divided by that coefficient's lag polynomial.
    (ar, ma, seasonal_ar, seasonal_ma), epsilon = coefficients, 1e-6
    terms = np.zeros((len(errors), 5, len(ar)))
    terms[1:, :2], terms[_WEEKLY_PERIOD:, 2:4], terms[:, 4:] = (
        errors[:-1],
        errors[:-_WEEKLY_PERIOD],
        errors,
    )
    _invert_daily_moving_average(terms[:, :2], np.array([ar, -ma - epsilon]))
    _invert_moving_average(
        _reshape_by_week(terms[:, 2:4]), np.array([seasonal_ar, -seasonal_ma - epsilon])
    )
    terms *= train_mask
    products = np.empty((len(ar), 5, 5))
    for k in range(4):
        products[:, k, k:] = products[:, k:, k] = (
            (terms[:, k, None] * terms[:, k:]).sum(axis=0).T
        )
    descent = products[:, :4, 4]
    is_free = (np.abs(coefficients.T) < 0.99) | (coefficients.T * descent < 0)
    gram = products[:, :4, :4] * is_free[:, None] * is_free[:, :, None]
    inverse = np.linalg.pinv(gram, rcond=1e-6**2, hermitian=True)
    return ((inverse * (descent * is_free)[:, None]).sum(axis=2) * is_free).T


def _one_step_errors(series: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return one-step errors indexed by day, candidate and SKU. Series must span whole weeks.

    ``coefficients`` holds AR, MA, seasonal AR and seasonal MA, each indexed by candidate and SKU.
    """
    ar, ma, seasonal_ar, seasonal_ma = coefficients
    seasonal_diff = series.copy()
    seasonal_diff[_WEEKLY_PERIOD:] -= series[:-_WEEKLY_PERIOD]
    errors = seasonal_diff.repeat(len(ar), axis=1)
    errors[1:] -= ar * errors[:-1]
    errors[_WEEKLY_PERIOD:] -= seasonal_ar * errors[:-_WEEKLY_PERIOD]
    _invert_daily_moving_average(errors, -ma)
    _invert_moving_average(_reshape_by_week(errors), -seasonal_ma)
    return errors


def _reshape_by_week(days: np.ndarray) -> np.ndarray:
    return days.reshape(-1, _WEEKLY_PERIOD, *days.shape[1:])


def _invert_moving_average(values: np.ndarray, weight: np.ndarray) -> None:
    """Invert an MA(1) filter in place with the recurrence ``x[t] += weight * x[t - 1]``."""
    for previous, current in zip(values, values[1:]):
        current += weight * previous


def _invert_daily_moving_average(days: np.ndarray, weight: np.ndarray) -> None:
    """Apply ``_invert_moving_average`` within weeks, then across weeks, to avoid a per-day loop."""
    weekdays = _reshape_by_week(days).swapaxes(0, 1)
    powers = np.cumprod([weight] * _WEEKLY_PERIOD, axis=0)
    _invert_moving_average(weekdays, weight)
    _invert_moving_average(weekdays[-1], powers[-1])
    for weekday, power in zip(weekdays[:-1], powers):
        weekday[1:] += power * weekdays[-1, :-1]


@dataclass(frozen=True)
class ChangepointTrend:
    """A piecewise linear trend plus weekly, yearly and sale effects (Taylor and Letham 2018).

    The slope can change at ``n_changepoints`` points in the first 80% of the training rows; a
    Laplace prior of scale ``flexibility`` shrinks most slope changes to zero. All SKUs use the same
    terms: a normal prior of scale ``yearly_scale``, tighter for higher harmonics, shrinks yearly
    seasonality when the history is too short to estimate it. Both scales are relative to peak
    sales. The model uses no lagged sales, so it forecasts the whole test period at once.
    """

    n_changepoints: int = 25
    flexibility: float = 0.025
    yearly_harmonics: int = 6
    yearly_scale: float = 0.03
    use_promotions: bool = False
    name: str = "ChangepointTrend"

    def predict(
        self, train: pd.DataFrame, test: pd.DataFrame, features: list[str]
    ) -> np.ndarray:
        data = pd.concat([train, test])
        n_train = len(train)
        day = data["day"].to_numpy(float)
        units = train["units_sold"].to_numpy()
        years = (day - day[0]) / _YEARLY_PERIOD
        knots = np.quantile(
            years[:n_train], np.linspace(0, 0.8, self.n_changepoints + 1)[1:]
        )
        harmonics = np.arange(self.yearly_harmonics) + 1
        angle = 2 * np.pi / _YEARLY_PERIOD * np.outer(day, harmonics)
        hinge_terms = np.maximum(years[:, None] - knots, 0)
        fourier_terms = [np.sin(angle), np.cos(angle)]
        regressors = _build_calendar_regressors(data, self.use_promotions)
        design = np.column_stack([hinge_terms, *fourier_terms, years, regressors])

        mean_units = units.mean()
        scale = np.abs(units).max() or 1.0
        x = design[:n_train]
        y = (units - mean_units) / scale
        # Approximate the Laplace-prior fit with iteratively reweighted ridge regression.
        precision = np.ones(x.shape[1])
        noise_var = y.var()
        gram = x.T @ x
        yearly_slice = slice(len(knots), len(knots) + 2 * len(harmonics))
        precision[yearly_slice] = np.tile(harmonics / self.yearly_scale, 2) ** 2
        for _ in range(20):
            weights = np.linalg.solve(
                gram + np.diag((noise_var + 1e-8) * precision), x.T @ y
            )
            abs_slope_changes = np.abs(weights[: len(knots)]) + 1e-6
            precision[: len(knots)] = 1 / (self.flexibility * abs_slope_changes)
            noise_var = np.square(y - x @ weights).mean()
        return mean_units + scale * (design[n_train:] @ weights)


def _build_calendar_regressors(
    data: pd.DataFrame | Mapping[str, np.ndarray], use_promotions: bool
) -> np.ndarray:
    sale_columns = (
        ["is_sale_season", "promo_strength"] if use_promotions else ["is_sale_season"]
    )
    return np.column_stack(
        [
            np.eye(_WEEKLY_PERIOD)[data["day_of_week"]],
            *(data[name] for name in sale_columns),
        ]
    )
