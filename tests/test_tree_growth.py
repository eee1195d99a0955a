"""Tests that histogram-based trees match MLlib at a cost independent of feature vector size."""

import subprocess
import sys
from unittest import mock

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F

from shelfcast.models.boosting import BoostedTrees, BoostingSettings

SETTINGS = BoostingSettings(
    rounds=3, learning_rate=0.4, max_leaves=8, feature_share=1.0, n_bins=32
)


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(0, 3001, 1, 2).selectExpr(
        "id",
        "rand(1) AS a",
        "greatest(randn(2), 0) AS b",
        "id % 7 AS c",
        "randn(3) AS noise",
    )
    return features_df.withColumn(
        "sales", F.expr("9 * a + 4 * a * b + if(c = 3, 8, 0) + noise")
    )


def collect_ordered_by_id(df, column):
    return [value for _, value in sorted(df.select("id", column).collect())]


@pytest.mark.parametrize("indicators", [(), (7,)])
def test_predictions_match_mllib_gbt(rows, indicators):
    one_hot_cols = {f"is_{n}": (F.col("c") == n).cast("double") for n in range(7)}
    input_cols = ["a", "b", *(one_hot_cols if indicators else ["c"])]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    vectors_df = assembler.transform(rows.withColumns(one_hot_cols))
    estimator = GBTRegressor(
        labelCol="sales",
        maxIter=3,
        stepSize=0.2,
        maxDepth=3,
        maxBins=32,
        minInstancesPerNode=20,
    )
    expected = collect_ordered_by_id(
        estimator.fit(vectors_df).transform(vectors_df), "prediction"
    )
    for model in (
        BoostedTrees.fit(rows, ["a", "b", "c"], SETTINGS, indicators),
        BoostedTrees.fit(vectors_df, ["features"], SETTINGS),
    ):
        assert np.allclose(
            collect_ordered_by_id(model.predict(vectors_df, clip=False), "pred_sales"),
            expected,
        )


def test_splits_on_rare_category_in_high_cardinality_feature(spark):
    large_df = spark.range(0, 2_000_000, 1, 8).selectExpr("id % 100000 AS store")
    large_df = large_df.withColumn("sales", F.expr("if(store = 77777, 50D, 10D)"))
    ensemble = BoostedTrees.fit(
        large_df, ["store"], SETTINGS.tuned(1), [100_000]
    ).ensemble
    assert (ensemble.numFeatures, ensemble.totalNumNodes) == (100_000, 3)
    assert list(ensemble.featureImportances.indices) == [77777]


def test_long_fit_reduces_rmse_each_round_without_leaking_cached_rdds(spark, rows):
    n_cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    model = BoostedTrees.fit(rows, ["a", "b", "c"], SETTINGS.tuned(22, max_leaves=2))
    assert (np.diff(model.rmse_by_round(rows)) < 0).all()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached


def test_fit_tasks_deserialize_without_shelfcast_installed(rows):
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def capture_dumps(serializer, command):
        payloads.append(original_dumps(serializer, command))
        return payloads[-1]

    with mock.patch.object(CloudPickleSerializer, "dumps", capture_dumps):
        BoostedTrees.fit(rows, ["a"], SETTINGS.tuned(2, max_leaves=2))
    script = "import pickle, sys; sys.modules['shelfcast'] = None; pickle.load(sys.stdin.buffer)"
    assert payloads
    for payload in payloads:
        subprocess.run(
            [sys.executable, "-c", script], input=payload, check=True, timeout=120
        )


def test_fit_each_shares_data_passes_and_matches_individual_fits(rows):
    base_settings = SETTINGS.tuned(2, feature_share=0.6)
    variants = [base_settings.tuned(2, max_leaves=4, learning_rate=0.1), base_settings]
    with mock.patch.object(
        RDD, "treeReduce", autospec=True, side_effect=RDD.treeReduce
    ) as spy:
        models = BoostedTrees.fit_each(rows, ["a", "b", "c"], variants)
    assert spy.call_count == 2 * 3 + 1
    for model, settings in zip(models, variants, strict=True):
        expected_df = BoostedTrees.fit(rows, ["a", "b", "c"], settings).predict(rows)
        assert collect_ordered_by_id(
            model.predict(rows), "pred_sales"
        ) == collect_ordered_by_id(expected_df, "pred_sales")
        assert model.training_errors == pytest.approx(
            model.rmse_by_round(rows), rel=1e-12
        )
    with pytest.raises(ValueError, match="must agree"):
        BoostedTrees.fit_each(rows, ["a"], [base_settings, base_settings.tuned(3)])


def test_small_histograms_are_aggregated_without_shuffle(rows):
    with mock.patch.object(RDD, "partitionBy", side_effect=RuntimeError("shuffled")):
        large_df = rows.sparkSession.range(0, 1_600_000, 1, 8).selectExpr(
            "id % 2 AS sales"
        )
        model = BoostedTrees.fit(large_df, ["sales"], SETTINGS.tuned(1, max_leaves=2))
    assert model.training_errors == [0]
