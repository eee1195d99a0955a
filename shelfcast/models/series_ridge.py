"""Per-series ridge regression, a local alternative to the global model.

Spark aggregates each series to its means and covariances, so no task holds a full series in memory.
NumPy then solves the resulting small linear systems in batches.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import rmse
from shelfcast.functions.values import clip_at_zero
from shelfcast.operators.model_tables import BASELINE_NUMBERS
from shelfcast.operators.splits import training_rows, validation_rows
from shelfcast.panel import SERIES_KEY
from shelfcast.sources.scratch import materialize

# Features with a standard deviation below this are treated as constant and left unscaled.
_MIN_STDDEV = 1e-6


def _fit(
    train_df: DataFrame, features: Sequence[str], alpha: float, min_rows: int
) -> DataFrame:
    n_cols = len(features) + 1

    @F.arrow_udf("array<double>")
    def solve_ridge(
        n_rows: pa.Array, covariances: pa.Array, stddevs: pa.Array
    ) -> pa.Array:
        def to_matrix(list_array: pa.Array) -> np.ndarray:
            return list_array.flatten().to_numpy().reshape(len(list_array), -1)

        i, j = np.triu_indices(n_cols)
        gram = np.empty((len(n_rows), n_cols, n_cols))
        gram[:, i, j] = gram[:, j, i] = (
            to_matrix(covariances) * n_rows.to_numpy()[:, None]
        )
        scale = np.column_stack([to_matrix(stddevs), np.ones(len(n_rows))])
        gram /= scale[:, :, None] * scale[:, None, :]
        weights = np.linalg.solve(
            gram[:, :-1, :-1] + alpha * np.eye(n_cols - 1), gram[:, :-1, -1:]
        )
        return pa.array(list(weights[:, :, 0]), pa.list_(pa.float64()))

    def safe_stddev(name: str) -> Column:
        stddev = F.sqrt(F.covar_pop(name, name))
        return F.when(stddev >= _MIN_STDDEV, stddev).otherwise(1.0)

    pairs = combinations_with_replacement([*features, "sales"], 2)
    moments = train_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_train"),
        F.avg("sales").alias("intercept"),
        F.array([F.avg(name) for name in features]).alias("means"),
        F.array([safe_stddev(name) for name in features]).alias("deviations"),
        F.array([F.covar_pop(*pair) for pair in pairs]).alias("covariances"),
    )
    return (
        moments.filter(F.col("n_train") >= min_rows)
        .withColumn("weights", solve_ridge("n_train", "covariances", "deviations"))
        .drop("covariances")
    )


def fit_series_ridge(
    df: DataFrame,
    features: Sequence[str] = BASELINE_NUMBERS,
    alpha: float = 1.0,
    min_rows: int = 30,
) -> DataFrame:
    """Return the weights and validation RMSE per series with at least ``min_rows`` training rows.

    Features are standardised per series, and the weights are reported on that scale.
    """
    models = materialize(_fit(training_rows(df), features, alpha, min_rows))
    means = F.col("means")
    stddevs = F.col("deviations")
    weights = F.col("weights")
    terms = [
        (F.col(name) - means[index]) / stddevs[index] * weights[index]
        for index, name in enumerate(features)
    ]
    prediction = clip_at_zero(sum(terms, F.col("intercept")))
    scores = (
        validation_rows(df)
        .join(models, list(SERIES_KEY))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_validation"),
            rmse("sales", prediction).alias("validation_rmse"),
        )
    )
    return models.join(scores, list(SERIES_KEY), "left").select(
        *SERIES_KEY,
        "n_train",
        F.zeroifnull("n_validation").alias("n_validation"),
        "intercept",
        *[weights[index].alias(f"w_{name}") for index, name in enumerate(features)],
        "validation_rmse",
    )
