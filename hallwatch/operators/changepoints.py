"""Forecasting with a piecewise linear trend, based on the additive model of Taylor and Letham (2018)."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hallwatch.operators.forecasting import HORIZON_DAYS, MIN_HISTORY_DAYS
from hallwatch.operators.sampling import SEED
from hallwatch.runtime import ConvergenceError

_RESULT_SCHEMA = "ds date, y bigint, trend double, weekly double, yhat double, yhat_lower double, yhat_upper double"

# Candidate changepoints are evenly spaced over the first _CHANGEPOINT_RANGE fraction of the history.
_MAX_CHANGEPOINTS = 25
_CHANGEPOINT_RANGE = 0.8
# Prior standard deviations of the linear trend and weekly seasonality, for counts scaled to a maximum of 1.
_TREND_PRIOR_SCALE = 5.0
_WEEKLY_PRIOR_SCALE = 10.0
_WEEKLY_FOURIER_ORDER = 3
_UNCERTAINTY_SAMPLES = 1000
_MOST_STEPS = 100_000


def changepoint_forecast(
    daily_df: DataFrame,
    by: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
    interval_width: float = 0.8,
    prior_scale: float = 0.05,
    min_days: int = MIN_HISTORY_DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Predict ``yhat`` (``trend`` plus ``weekly``) for the observed days and the next ``horizon`` days.

    ``y`` is null on future days. A larger changepoint ``prior_scale`` makes the trend more flexible. The prediction
    interval covers ``interval_width`` of the simulated paths. These include noise and new changepoints with the
    historical frequency and magnitude, so the interval widens over the horizon.

    Series are fitted in parallel and must have one row per day. Those with fewer than ``min_days`` days are dropped.
    """
    keys = list(by)
    schema = StructType(
        [*daily_df.select(*keys).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )

    def forecast_group(series: pd.DataFrame) -> pd.DataFrame:
        if len(series) < max(min_days, 2):
            return pd.DataFrame(columns=schema.names)
        result = _forecast(
            series.sort_values("ds"),
            horizon,
            interval_width,
            prior_scale,
            np.random.default_rng(seed),
        )
        return result.assign(**{key: series[key].iloc[0] for key in keys})

    return (
        daily_df.withColumn("_all", F.lit(True))
        .groupBy("_all", *keys)
        .applyInPandas(forecast_group, schema)
    )


def _forecast(
    series: pd.DataFrame,
    horizon: int,
    interval_width: float,
    prior_scale: float,
    rng: np.random.Generator,
) -> pd.DataFrame:
    history_dates = series["ds"].to_numpy(dtype="datetime64[D]")
    dates = np.concatenate(
        [history_dates, history_dates[-1] + np.arange(1, horizon + 1)]
    )
    scaled_time = (dates - history_dates[0]) / (history_dates[-1] - history_dates[0])
    y_scale = max(series["y"].abs().max(), 1)

    last_candidate = max(int(len(history_dates) * _CHANGEPOINT_RANGE) - 1, 1)
    changepoints = scaled_time[
        np.unique(
            np.linspace(0, last_candidate, _MAX_CHANGEPOINTS + 1).round().astype(int)
        )[1:]
    ]
    angles = (
        2
        * np.pi
        / 7
        * np.outer(dates.astype(int) % 7, np.arange(1, _WEEKLY_FOURIER_ORDER + 1))
    )
    trend_terms = np.column_stack(
        [
            np.maximum(scaled_time[:, None] - changepoints, 0),
            np.ones(len(dates)),
            scaled_time,
        ]
    )
    weekly_terms = np.column_stack([np.sin(angles), np.cos(angles)])
    design = np.column_stack([trend_terms, weekly_terms])[: len(history_dates)]
    weights, noise_std = _fit_map_estimate(
        design, series["y"].to_numpy() / y_scale, len(changepoints), prior_scale
    )
    trend = y_scale * trend_terms @ weights[: trend_terms.shape[1]]
    weekly = y_scale * weekly_terms @ weights[trend_terms.shape[1] :]

    time_step = np.timedelta64(1, "D") / (history_dates[-1] - history_dates[0])
    slope_changes = rng.laplace(
        0, np.abs(weights[: len(changepoints)]).mean(), (_UNCERTAINTY_SAMPLES, horizon)
    )
    slope_changes *= rng.random(slope_changes.shape) < len(changepoints) * time_step
    drift = np.pad(
        slope_changes.cumsum(axis=1).cumsum(axis=1) * time_step, ((0, 0), (1, 0))
    )
    errors = drift + rng.normal(0, noise_std, (_UNCERTAINTY_SAMPLES, 1))
    error_quantiles = y_scale * np.quantile(np.abs(errors), interval_width, axis=0)
    margin = np.concatenate(
        [np.full(len(history_dates), error_quantiles[0]), error_quantiles[1:]]
    )

    yhat = trend + weekly
    observed = pd.array([*series["y"], *[None] * horizon], dtype="Int64")
    return pd.DataFrame(
        {
            "ds": dates.astype(object),
            "y": observed,
            "trend": trend,
            "weekly": weekly,
            "yhat": yhat,
            "yhat_lower": yhat - margin,
            "yhat_upper": yhat + margin,
        }
    )


def _fit_map_estimate(
    design: np.ndarray, y: np.ndarray, num_changepoints: int, prior_scale: float
) -> tuple[np.ndarray, float]:
    """Compute MAP estimates of the weights and noise standard deviation by iteratively reweighted ridge regression.

    The first ``num_changepoints`` weights have a Laplace prior, which shrinks most of them to 0.
    """
    prior_variance = np.repeat(
        [prior_scale**2, _TREND_PRIOR_SCALE**2, _WEEKLY_PRIOR_SCALE**2],
        [num_changepoints, 2, 2 * _WEEKLY_FOURIER_ORDER],
    )
    gram, xty = design.T @ design, design.T @ y
    weights = np.zeros(len(prior_variance))
    noise_std = max(y.std(), 1e-6)
    for _ in range(_MOST_STEPS):
        previous_weights = weights
        weights = np.linalg.solve(gram + np.diag(noise_std**2 / prior_variance), xty)
        noise_std = max(np.sqrt(np.mean((y - design @ weights) ** 2)), 1e-6)
        prior_variance[:num_changepoints] = prior_scale * np.maximum(
            np.abs(weights[:num_changepoints]), 1e-10
        )
        if np.abs(weights - previous_weights).max() < 1e-7:
            return weights, noise_std
    raise ConvergenceError(
        f"The trend's weights were still moving after {_MOST_STEPS} steps."
    )
