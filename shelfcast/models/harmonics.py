"""Spectral analysis and harmonic regression forecasts for daily series.

Spark aggregates the sales into one array of daily values per series. NumPy then runs the Fourier
transform or a small least-squares fit on each array on the executors. The UDFs are
self-contained, so executors need NumPy and PyArrow but not this package.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.days import collect_sales_arrays, with_future_dates
from shelfcast.panel import DAYS_PER_WEEK, DAYS_PER_YEAR, HORIZON_DAYS


def periodogram(
    daily_sales: DataFrame, keys: Sequence[str], min_days: int = 14
) -> DataFrame:
    """Compute the power at each positive Fourier frequency of each linearly detrended series."""

    @F.arrow_udf("array<double>")
    def compute_spectra(batch: pa.Array) -> pa.Array:
        spectra = []
        for series in batch:
            sales = series.values.to_numpy()
            time = np.arange(len(sales)) - (len(sales) - 1) / 2
            centred = sales - sales.mean()
            residuals = centred - time * (time @ centred) / (time @ time)
            spectra.append(np.abs(np.fft.rfft(residuals)[1:]) ** 2 / len(sales))
        return pa.array(spectra, pa.list_(pa.float64()))

    spectra = collect_sales_arrays(daily_sales, keys, min_days).select(
        *keys, F.size("sales").alias("n_days"), compute_spectra("sales").alias("powers")
    )
    n_cycles = F.col("pos") + 1
    # Spectra are never empty, but a non-outer explode would evaluate the UDF twice to check.
    return spectra.select(*keys, "n_days", F.posexplode_outer("powers")).select(
        *keys,
        n_cycles.alias("n_cycles"),
        (F.col("n_days") / n_cycles).alias("period_days"),
        F.col("col").alias("power"),
    )


def forecast_harmonic(
    daily_sales: DataFrame,
    keys: Sequence[str],
    n_harmonics: int = 4,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each series longer than a year using trend, weekday and yearly Fourier terms."""

    def build_design_matrix(n_days: int) -> np.ndarray:
        day = np.arange(1, n_days + 1)
        angles = np.outer(day, np.arange(1, n_harmonics + 1)) * (
            2 * np.pi / DAYS_PER_YEAR
        )
        weekday_dummies = np.eye(DAYS_PER_WEEK)[day % DAYS_PER_WEEK]
        return np.column_stack(
            [day / n_days, weekday_dummies, np.sin(angles), np.cos(angles)]
        )

    @F.arrow_udf("struct<forecasts: array<double>, train_rmse: double>")
    def fit_predict(batch: pa.Array) -> pa.Array:
        forecasts, errors = [], []
        for series in batch:
            sales = series.values.to_numpy()
            x_train, x_future = np.split(
                build_design_matrix(len(sales) + horizon), [len(sales)]
            )
            weights = np.linalg.solve(x_train.T @ x_train, x_train.T @ sales)
            forecasts.append(x_future @ weights)
            errors.append(np.sqrt(np.mean((sales - x_train @ weights) ** 2)))
        fields = [
            pa.array(forecasts, pa.list_(pa.float64())),
            pa.array(errors, pa.float64()),
        ]
        return pa.StructArray.from_arrays(fields, ["forecasts", "train_rmse"])

    eligible_series = collect_sales_arrays(
        daily_sales, keys, min_days=DAYS_PER_YEAR + 1
    )
    models = eligible_series.select(
        *keys, "last_date", fit_predict("sales").alias("fit")
    )
    forecast = F.element_at("fit.forecasts", F.col("step")).alias("forecast")
    return with_future_dates(models, horizon).select(
        *keys, "date", forecast, "fit.train_rmse"
    )
