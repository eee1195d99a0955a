"""Tests for boosted trees: holdout accuracy, training invariants and output validation."""

import datetime as dt
from collections import namedtuple
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models.boosting import (
    MAIN_SETTINGS,
    BoostedTrees,
    fit_with_early_stopping,
    find_early_stopping_rounds,
)
from shelfcast.plans.features.queries import baseline_feature_table
from shelfcast.plans.training import records
from shelfcast.sources import files
from shelfcast.sources.outputs import Output
from tests.awkward import day
from tests.by_hand import rmse, rmsle, run_named_statement

ROUNDS = 5
FAST_SETTINGS = replace(MAIN_SETTINGS, rounds=2)

FullRun = namedtuple("FullRun", ["folder", "report"])


def as_pandas(df):
    return df.toArrow().to_pandas()


def read_run_record(spark, output_dir):
    return files.read_json(
        spark, f"{Output(spark, str(output_dir)).current()}/run.json"
    )


@pytest.fixture(scope="module")
def model_table(small_dir):
    return run_named_statement("boosting_feature_table", small_dir)


@pytest.fixture(scope="module")
def mean_rmse(model_table):
    train_mean = model_table.query("not is_validation").sales.mean()
    return rmse(model_table.query("is_validation").sales, train_mean)


def test_rounds_precedence_is_argument_then_env_var_then_default(monkeypatch):
    monkeypatch.delenv("SHELFCAST_ROUNDS", raising=False)
    assert MAIN_SETTINGS.tuned().rounds == 2000
    monkeypatch.setenv("SHELFCAST_ROUNDS", "9")
    assert (MAIN_SETTINGS.tuned().rounds, MAIN_SETTINGS.tuned(3).rounds) == (9, 3)
    with pytest.raises(ValueError, match="No trees"):
        MAIN_SETTINGS.tuned(learning_rate=0)


def test_additional_rounds_reduce_holdout_rmse(spark):
    features = [f"bit{n}" for n in range(6)]
    df = spark.range(1280).withColumns(
        {name: F.getbit("id", F.lit(n)) for n, name in enumerate(features)}
    )
    df = df.withColumn("sales", F.expr(f"10D * ({' + '.join(features)})"))
    settings = MAIN_SETTINGS.tuned(12, learning_rate=0.7, max_leaves=4)
    model = BoostedTrees.fit(df.where("id < 1024"), features, settings)
    errors = model.rmse_by_round(df.where("id >= 1024"))
    assert errors[0] == pytest.approx(10) and errors[-1] < 1
    assert model.rmse_by_round(df.limit(0)) == [None] * 12


@pytest.mark.parametrize(
    ("errors", "patience", "expected"),
    [
        ([5, 4, 4.5, 4.2, 3], 2, (2, 4)),
        ([5, 4, 4.5, 4.2, 3], 3, (5, 5)),
        ([4, 4, 4], 1, (1, 2)),
        ([4], 200, (1, 1)),
    ],
)
def test_early_stopping_respects_patience(errors, patience, expected):
    assert find_early_stopping_rounds(errors, patience) == expected


def test_training_stops_early_when_holdout_error_stops_improving(spark):
    df = spark.range(400).selectExpr("id % 2 AS a", "id div 200 AS b")
    train_df, holdout_df = (
        df.withColumn("sales", F.expr(f"100D * a + {n} * b")) for n in (10, -10)
    )
    stump_settings = replace(MAIN_SETTINGS, max_leaves=2, feature_share=1.0)
    with mock.patch.object(BoostedTrees, "fit", wraps=BoostedTrees.fit) as fit_spy:
        model, errors = fit_with_early_stopping(
            train_df, holdout_df, ["a", "b"], stump_settings, patience=1
        )
    assert (model.settings.rounds, len(errors)) == (1, 2)
    assert [call.args[2].rounds for call in fit_spy.call_args_list] == [4]


def test_boosting_round_shrinks_residual_by_learning_rate(spark):
    df = spark.range(400).selectExpr("id % 2 AS a", "id div 200 AS b")
    df = df.withColumn("sales", F.expr("100D * a + 10D * b"))
    stump_settings = replace(
        FAST_SETTINGS, learning_rate=0.3, max_leaves=2, feature_share=1.0
    )
    model = BoostedTrees.fit(df, ["a", "b"], stump_settings)
    assert model.rmse_by_round(df) == pytest.approx([5, 3.5])
    first_round_df = model.first_rounds(1).predict(df).select("pred_sales").distinct()
    assert sorted(first_round_df.collect()) == [(5,), (105,)]


@pytest.mark.parametrize("ids", [[0], [0, 1, 1], [0, 1, 2]])
def test_rejects_submission_with_missing_duplicate_or_unknown_ids(spark, table, ids):
    horizon_df = table(
        "sales_horizon", [(row_id, day(0), 1, "TEA", 0) for row_id in (0, 1)]
    )
    submission_df = spark.createDataFrame([(row_id,) for row_id in ids], "id long")
    with pytest.raises(ValueError, match="misses, repeats or invents"):
        records.validate_submission_ids(submission_df, horizon_df)


@pytest.mark.parametrize("prediction", [None, -0.1, np.inf, np.nan])
def test_rejects_null_negative_or_non_finite_predictions(spark, prediction):
    df = spark.createDataFrame([(1.0, prediction)], "sales double, pred_sales double")
    with pytest.raises(ValueError, match="missing, infinite or negative"):
        records.compute_validated_scores(df)
