"""Linear autoregressive model, used as a baseline for neural forecasts."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, transform

from signalmill.operators.python_rows import flat_map_rows
from signalmill.operators.series import LAGS, clip, scale, unscale


def _fit_and_forecast(
    scaled: np.ndarray, horizon: int, lags: int, penalty: float
) -> np.ndarray:
    samples = sliding_window_view(scaled, lags + 1)
    means = samples.mean(axis=0)
    scatter = (samples - means).T @ (samples - means)
    weights = np.linalg.solve(
        scatter[:lags, :lags] + penalty * np.eye(lags), scatter[:lags, lags]
    )
    intercept = means[lags] - means[:lags] @ weights
    values = np.concatenate([scaled[-lags:], np.zeros(horizon)])
    for step in range(horizon):
        values[step + lags] = intercept + values[step : step + lags] @ weights
    return values[lags:]


def forecast_linear(
    series: DataFrame, horizon: int, lags: int = LAGS, penalty: float = 1.0
) -> DataFrame:
    """Add ``forecast``, a recursive ``horizon``-step forecast from a ridge regression on ``lags`` lagged values.

    Every packed series must be longer than ``lags``. Each series is min-max scaled to [0, 1] before fitting, and
    its forecast is clipped to the range of its history.
    """
    with_bounds = series.withColumns(
        {"lo": array_min("history.value"), "hi": array_max("history.value")}
    )
    forecasts = flat_map_rows(
        with_bounds.withColumn("scaled", transform("history.value", scale)).drop(
            "history"
        ),
        lambda scaled: [(_fit_and_forecast(scaled, horizon, lags, penalty),)],
        ["scaled"],
        "forecast array<double>",
    )
    return forecasts.withColumn(
        "forecast", transform("forecast", lambda value: clip(unscale(value)))
    )
