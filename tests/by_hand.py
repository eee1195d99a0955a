"""Unoptimized single-machine reference implementations for validating the Spark models."""

from collections.abc import Callable

import numpy as np
import pandas as pd

from shelfcast.operators.model_tables import BASELINE_CATEGORIES, BASELINE_NUMBERS
from shelfcast.plans.statements import load_statement
from tests.compare import run_statement

Predict = Callable[[pd.DataFrame], np.ndarray]


def run_named_statement(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named SQL statement and return the result as a pandas DataFrame."""
    return run_statement(load_statement(name), data_dir).to_pandas(
        integer_object_nulls=True
    )


def fit_ridge(train_df: pd.DataFrame, alpha: float = 1.0) -> Predict:
    """Fit ridge regression on the dense baseline feature matrix and return a predict function."""
    numeric_df = train_df[list(BASELINE_NUMBERS)].astype(float)
    means = numeric_df.mean()
    stds = numeric_df.std(ddof=0).replace(0, 1)
    levels = {name: train_df[name].map(repr).unique() for name in BASELINE_CATEGORIES}

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        scaled = (df[list(BASELINE_NUMBERS)].astype(float) - means) / stds
        one_hot = [
            df[name].map(repr).to_numpy()[:, None] == seen
            for name, seen in levels.items()
        ]
        return np.hstack([scaled, *one_hot])

    features = build_design_matrix(train_df)
    sales = train_df.sales.to_numpy()
    col_means = features.mean(axis=0)
    centred = features - col_means
    penalty = alpha * np.eye(len(col_means))
    weights = np.linalg.solve(
        centred.T @ centred + penalty, centred.T @ (sales - sales.mean())
    )
    return lambda df: np.maximum(
        (build_design_matrix(df) - col_means) @ weights + sales.mean(), 0
    )


def fit_ridge_baseline(data_dir: str) -> Predict:
    """Fit the ridge baseline on the training split of ``data_dir``."""
    return fit_ridge(
        run_named_statement("baseline_feature_table", data_dir).query(
            "not is_validation"
        )
    )


def rmse(sales: pd.Series, predicted) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean((sales - predicted) ** 2)))


def rmsle(sales: pd.Series, predicted) -> float:
    """Return the root mean squared log error over the rows with sales above -1."""
    return rmse(np.log1p(sales.where(sales > -1)), np.log1p(predicted))
