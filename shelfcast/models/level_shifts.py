"""Changepoint detection for level shifts using optimal partitioning (Jackson et al. 2005)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import clip_at_zero, is_finite
from shelfcast.operators.days import deduplicate_series_days
from shelfcast.panel import SERIES_KEY

# Keeps the changepoint penalty positive, so that a nearly constant series is not split.
_MIN_VARIANCE = 0.01


def _find_optimal_segmentation(
    values: Column, min_values: int, penalty_scale: float
) -> Column:
    """Return a struct of the minimum ``cost``, changepoint indices ``cuts`` and final ``level``."""

    def segment(series: np.ndarray) -> dict:
        n_values = len(series)
        centred = series - series.mean()
        penalty = penalty_scale * np.log(n_values) * max(series.var(), _MIN_VARIANCE)
        cumsum = np.append(0, centred.cumsum())
        # Per prefix: the minimum cost minus its sum of squares, and the start of its last segment.
        min_cost = np.full(n_values + 1, np.inf)
        last_start = np.zeros(n_values + 1, int)
        min_length, min_cost[0] = min(min_values, n_values), -penalty
        # Endpoints less than min_length apart are independent, so they can be vectorized.
        for first_end in range(min_length, n_values + 1, min_length):
            ends = np.arange(first_end, min(first_end + min_length, n_values + 1))
            lengths = ends[:, None] - np.arange(first_end)
            costs = (
                min_cost[:first_end]
                - (cumsum[ends, None] - cumsum[:first_end]) ** 2 / lengths
            )
            costs[lengths < min_length] = np.inf
            min_cost[ends], last_start[ends] = costs.min(
                axis=1
            ) + penalty, costs.argmin(axis=1)
        changepoints, start = [], n_values
        while start := last_start[start]:
            changepoints.insert(0, start)
        cost = max(min_cost[-1] + centred @ centred, 0.0)
        return {
            "cost": cost,
            "cuts": changepoints,
            "level": series[last_start[-1] :].mean(),
        }

    @F.arrow_udf("cost double, cuts array<int>, level double")
    def segment_batch(batch: pa.Array) -> pa.Array:
        fields = {
            "cost": pa.float64(),
            "cuts": pa.list_(pa.int32()),
            "level": pa.float64(),
        }
        return pa.array(
            [segment(series.values.to_numpy()) for series in batch], pa.struct(fields)
        )

    return segment_batch(values)


def find_level_shifts(
    history: DataFrame, min_values: int = 30, penalty_scale: float = 3.0
) -> DataFrame:
    """Split each series' log sales into constant-mean segments of at least ``min_values`` points.

    The segmentation minimises the squared deviations from the segment means plus a penalty of
    ``penalty_scale * log(n_values) * variance`` per changepoint. Days without finite sales are
    skipped rather than treated as zero.
    """
    observation = F.struct("date", F.log1p(clip_at_zero("sales")).alias("value"))
    series = (
        deduplicate_series_days(history)
        .filter(is_finite("sales"))
        .groupBy(*SERIES_KEY)
        .agg(F.sort_array(F.collect_list(observation)).alias("days"))
        .withColumn(
            "best",
            _find_optimal_segmentation(F.col("days.value"), min_values, penalty_scale),
        )
    )
    shift_dates = F.transform("best.cuts", lambda index: F.col("days")[index]["date"])
    return series.select(
        *SERIES_KEY,
        F.size("days").alias("n_values"),
        "best.cost",
        shift_dates.alias("shift_dates"),
        F.coalesce(F.array_max(shift_dates), F.col("days")[0]["date"]).alias(
            "stable_since"
        ),
        F.col("best.level").alias("current_level"),
    )
