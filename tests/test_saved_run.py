"""Tests for saving the outputs of a training run."""

import pytest
from shelfcast.plans.training.records import compute_validated_scores, write_and_score


def test_write_and_score_raises_on_invalid_prediction(spark, tmp_path):
    df = spark.range(3).selectExpr("1D AS sales", "id - 1D AS pred_sales")
    with pytest.raises(ValueError, match="1 predictions are missing"):
        write_and_score(df, lambda scored_df: scored_df.write.csv(f"{tmp_path}/rows"))
