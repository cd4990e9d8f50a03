"""Fit one daily series with a piecewise-linear trend and multiplicative weekly and yearly seasonality.

The model follows Taylor and Letham, "Forecasting at Scale" (2018): slope changes have a Laplace
prior, seasonality is a Fourier series with a normal prior, and the fit is the maximum a posteriori
(MAP) estimate. This code runs on executors and expects one value per calendar day.
"""

import numpy as np

from tillcast.config import INTERVAL_LEVELS, Forecasting, band_deviations

DAYS_PER_WEEK = 7
DAYS_PER_LEAP_YEAR = 366
CURVE_FIELD_TYPES = {
    "first_day": "int",
    "last_day": "int",
    "n_days": "bigint",
    "level": "double",
    "slope": "double",
    "changepoints": "array<double>",
    "slope_changes": "array<double>",
    "weekly_terms": "array<double>",
    "yearly_terms": "array<double>",
    "band_level": "int",
    "bands": "array<double>",
    "drift": "double",
}

_WEEKLY_FOURIER_ORDER = 3
_YEARLY_FOURIER_ORDER = 10
_MAX_CHANGEPOINTS = 25
_CHANGEPOINT_RANGE = 0.8
_DAYS_PER_CHANGEPOINT = 20
_MIN_DAYS_FOR_SLOPE = 28
_MIN_DAYS_FOR_YEARLY = 180
_MAX_UNOBSERVED_FRACTION = 1 / 3
_TREND_PRIOR_SCALE = 5.0
# A day of the year is unobserved if there is no data within this radius. On those days, a prior on
# the daily change in yearly seasonality, with the scale below, keeps the curve smooth across gaps.
_OBSERVED_RADIUS_DAYS = 3
_UNOBSERVED_DAILY_CHANGE = 0.005
_MAX_ITERATIONS = 50


def fit_curve(
    epoch_days: np.ndarray,
    days_of_year: np.ndarray,
    y: np.ndarray,
    settings: Forecasting,
    simplify: bool = False,
) -> dict:
    """Fit the model to ``y`` and return the fields in ``CURVE_FIELD_TYPES``.

    ``epoch_days`` are days since 1970-01-01 in ascending order, and ``days_of_year`` are their
    positions in the year. With ``simplify``, a series that is short or has over a third of the year
    unobserved falls back to a simpler model, at minimum a constant mean.
    """
    elapsed_days = epoch_days - epoch_days[0]
    span = max(elapsed_days[-1], 1)
    scale = np.abs(y).max() or 1.0
    has_slope = not simplify or len(y) >= _MIN_DAYS_FOR_SLOPE
    n_changepoints = has_slope * min(_MAX_CHANGEPOINTS, len(y) // _DAYS_PER_CHANGEPOINT)
    changepoints = np.quantile(
        elapsed_days,
        np.linspace(0, _CHANGEPOINT_RANGE, n_changepoints + 1)[1:],
        method="nearest",
    )
    hinges = np.maximum(elapsed_days[:, None] - changepoints, 0)
    trend_basis = np.column_stack(
        [np.ones(len(y)), has_slope * elapsed_days / span, hinges / span]
    )

    weekly_basis = _build_fourier_basis(
        epoch_days, DAYS_PER_WEEK, has_slope * _WEEKLY_FOURIER_ORDER
    )
    unobserved_days = _find_unobserved_days(days_of_year)
    has_enough_history = span >= DAYS_PER_LEAP_YEAR and len(y) >= _MIN_DAYS_FOR_YEARLY
    has_yearly = (
        not simplify
        or has_enough_history
        and len(unobserved_days) <= _MAX_UNOBSERVED_FRACTION * DAYS_PER_LEAP_YEAR
    )
    yearly_order = has_yearly * _YEARLY_FOURIER_ORDER
    season_basis = np.hstack(
        [
            weekly_basis,
            _build_fourier_basis(days_of_year, DAYS_PER_LEAP_YEAR, yearly_order),
        ]
    )
    basis_diffs = _build_fourier_basis(
        unobserved_days + 1, DAYS_PER_LEAP_YEAR, yearly_order
    ) - _build_fourier_basis(unobserved_days, DAYS_PER_LEAP_YEAR, yearly_order)
    smoothness_penalty = basis_diffs.T @ basis_diffs / _UNOBSERVED_DAILY_CHANGE**2

    trend_coefs, season_coefs = _fit_map_coefficients(
        trend_basis, season_basis, smoothness_penalty, y / scale, settings
    )
    residuals = y - scale * (trend_basis @ trend_coefs) * (
        1 + season_basis @ season_coefs
    )
    slope_changes = trend_coefs[2:] * scale / span
    return {
        "first_day": epoch_days[0],
        "last_day": epoch_days[-1],
        "n_days": len(y),
        "level": trend_coefs[0] * scale,
        "slope": trend_coefs[1] * scale / span,
        "changepoints": changepoints.astype(float),
        "slope_changes": slope_changes,
        "weekly_terms": season_coefs[: weekly_basis.shape[1]],
        "yearly_terms": season_coefs[weekly_basis.shape[1] :],
        "band_level": settings.band_level,
        "bands": [_interval_half_width(residuals, level) for level in INTERVAL_LEVELS],
        # If slope changes continue at the historical rate, trend variance after h days is drift * h^3.
        "drift": np.sum(slope_changes**2) / (3 * span),
    }


def _build_fourier_basis(days: np.ndarray, period: int, order: int) -> np.ndarray:
    """Return a design matrix with interleaved sine and cosine columns for each harmonic."""
    angles = 2 * np.pi * np.outer(days % period, np.arange(1, order + 1)) / period
    return np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(
        len(days), 2 * order
    )


def _find_unobserved_days(days_of_year: np.ndarray) -> np.ndarray:
    covered_days = days_of_year[:, None] + np.arange(
        -_OBSERVED_RADIUS_DAYS, _OBSERVED_RADIUS_DAYS + 1
    )
    return np.setdiff1d(
        np.arange(DAYS_PER_LEAP_YEAR), covered_days % DAYS_PER_LEAP_YEAR
    )


def _fit_map_coefficients(
    trend_basis: np.ndarray,
    season_basis: np.ndarray,
    smoothness_penalty: np.ndarray,
    y: np.ndarray,
    settings: Forecasting,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the trend and seasonality coefficients with Gauss-Newton iterations.

    Each iteration solves a ridge regression that approximates the Laplace prior on a slope change
    with a normal prior whose variance is the prior scale times the change's current magnitude.
    ``smoothness_penalty`` is an additional prior precision matrix for the trailing (yearly)
    coefficients.
    """
    n_trend = trend_basis.shape[1]
    changepoint_slice = slice(2, n_trend)
    prior_variances = np.full(
        n_trend + season_basis.shape[1], settings.seasonality_prior_scale**2
    )
    prior_variances[:2] = _TREND_PRIOR_SCALE**2
    prior_variances[changepoint_slice] = settings.changepoint_prior_scale**2
    weights = np.zeros(len(prior_variances))
    weights[0] = y.mean()
    smoothness_penalty = np.pad(
        smoothness_penalty, (len(weights) - len(smoothness_penalty), 0)
    )

    def compute_components(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return trend_basis @ weights[:n_trend], 1 + season_basis @ weights[n_trend:]

    def compute_loss(weights: np.ndarray, ridge: np.ndarray) -> float:
        return (
            np.sum((y - np.multiply(*compute_components(weights))) ** 2)
            + weights @ ridge @ weights
        )

    for _ in range(_MAX_ITERATIONS):
        trend, season = compute_components(weights)
        residuals = y - trend * season
        ridge = max(np.mean(residuals**2), 1e-8) * (
            np.diag(1 / prior_variances) + smoothness_penalty
        )
        jacobian = np.hstack(
            [trend_basis * season[:, None], season_basis * trend[:, None]]
        )
        step = np.linalg.solve(
            jacobian.T @ jacobian + ridge, jacobian.T @ residuals - ridge @ weights
        )
        while np.abs(step).max() > 1e-9 and compute_loss(
            weights + step, ridge
        ) > compute_loss(weights, ridge):
            step /= 2
        weights += step
        prior_variances[changepoint_slice] = settings.changepoint_prior_scale * (
            np.abs(weights[changepoint_slice]) + 1e-6
        )
        if np.abs(step).max() < 1e-4:
            break
    return weights[:n_trend], weights[n_trend:]


def _interval_half_width(residuals: np.ndarray, level: int) -> float:
    """Return the prediction interval half-width as a quantile of the absolute residuals.

    Unlike the standard deviation, a quantile is robust to a few bulk orders. Short series fall
    back to a normal approximation.
    """
    if len(residuals) >= _MIN_DAYS_FOR_SLOPE:
        return np.quantile(np.abs(residuals), level / 100, method="higher")
    return band_deviations(level) * residuals.std(ddof=min(1, len(residuals) - 1))
