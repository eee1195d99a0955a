"""Validation checks, metrics and run metadata for the training jobs."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import as_flag, is_finite
from shelfcast.operators.accuracy import error_scores, is_scorable
from shelfcast.operators.splits import describe_time_split
from shelfcast.sources import files
from shelfcast.sources.outputs import Output
from shelfcast.sources.tables import get_table_fingerprint


def request(
    spark: SparkSession, data_dir: str, table_names: Sequence[str], **settings: Any
) -> dict[str, Any]:
    """Build a run request from the settings and the fingerprints of the input tables."""
    return {
        "inputs": {
            name: get_table_fingerprint(spark, data_dir, name) for name in table_names
        },
        **settings,
    }


def is_up_to_date(output: Output, run_request: dict[str, Any]) -> bool:
    """Return whether the output's current version matches the given :func:`request`."""
    if not output.exists():
        return False
    run_metadata = files.read_json(output.spark, f"{output.current()}/run.json")
    return all(run_metadata.get(name) == value for name, value in run_request.items())


def summarize_split(df: DataFrame) -> dict[str, Any]:
    """Return a model table's cutoff and the sizes of its training and validation sets."""
    return describe_time_split(df).first().asDict()


def compute_validated_scores(predictions_df: DataFrame) -> dict[str, Any]:
    """RMSE and RMSLE of clipped predictions. Stops if one is missing, infinite or negative."""
    return _validate_scores(predictions_df.agg(*_score_aggregates()).first().asDict())


def write_and_score(
    predictions_df: DataFrame, write: Callable[[DataFrame], None]
) -> dict[str, Any]:
    """Like :func:`compute_validated_scores`, but observe the metrics while ``write`` runs."""
    observation = Observation()
    write(predictions_df.observe(observation, *_score_aggregates()))
    return _validate_scores(dict(observation.get))


def _score_aggregates() -> list[Column]:
    is_valid = is_finite("pred_sales") & (F.col("pred_sales") >= 0)
    return [
        *error_scores(),
        F.count_if(~is_scorable()).alias("n_left_out_of_rmsle"),
        F.count_if(as_flag(is_valid) == 0).alias("n_unsound"),
    ]


def _validate_scores(scores: dict[str, Any]) -> dict[str, Any]:
    if n_invalid := scores.pop("n_unsound"):
        raise ValueError(f"{n_invalid} predictions are missing, infinite or negative.")
    return scores


def mean_forecast_rmse(df: DataFrame) -> float | None:
    """Return the validation RMSE of a baseline that always predicts the mean training sales."""
    is_validation = F.col("is_validation")
    sales = F.col("sales")
    mean_diff = F.avg(F.when(is_validation, sales)) - F.avg(
        F.when(~is_validation, sales)
    )
    return df.agg(
        F.sqrt(F.var_pop(F.when(is_validation, sales)) + mean_diff**2)
    ).first()[0]


def validate_submission_ids(submission_df: DataFrame, horizon_df: DataFrame) -> None:
    """Raise ValueError unless the submission has exactly one row per horizon id and no others."""
    counts_df = (
        submission_df.groupBy("id")
        .count()
        .join(horizon_df.select("id", "date"), "id", "full")
    )
    invalid_df = counts_df.filter(
        ~F.col("count").eqNullSafe(1) | F.col("date").isNull()
    )
    if example := invalid_df.first():
        raise ValueError(
            f"The submission misses, repeats or invents ids, such as {example.id}."
        )
