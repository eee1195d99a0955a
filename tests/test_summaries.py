"""Tests for histograms, sketches and error metrics."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shelfcast.operators import accuracy, distributions
from shelfcast.operators.profile import estimate_active_counts
from shelfcast.plans.evaluation.queries import forecast_error_report
from shelfcast.plans.exploration import queries as exploration
from shelfcast.plans.statements import load_statement
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.outputs import Output
from tests.compare import assert_same_rows, run_statement


def get_nonempty_bins(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "x double")
    bins = distributions.histogram(df, "x").collect()
    return {row.bin: row.n_rows for row in bins if row.n_rows}


def test_histogram_edges(spark):
    assert get_nonempty_bins(spark, [0.0, 5.0, 10.0, np.inf, -np.inf, None]) == {
        0: 1,
        25: 1,
        49: 1,
    }
    assert get_nonempty_bins(spark, [3.0, 3.0]) == {25: 2}


def test_value_on_bin_edge_is_assigned_to_upper_bin(spark):
    edges = [0.1 + i * (0.7 - 0.1) / 50 for i in range(50)]
    assert get_nonempty_bins(spark, [*edges, 0.7]) == dict.fromkeys(range(49), 1) | {
        49: 2
    }


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_approx_active_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sales_pdf = pd.read_parquet(f"{data_dir}/sales_history.parquet").query("sales > 0")
    dates = sales_pdf.date.astype(str)
    actual = exploration.approx_active_counts(spark, data_dir).collect()
    assert {row.period for row in actual} == {*dates.str[:7], *dates.str[:4], "all"}
    for period, n_rows, *estimates in actual:
        pdf = sales_pdf[dates.str.startswith(period) | (period == "all")]
        grains = (["store_nbr"], ["family"], ["store_nbr", "family"])
        assert n_rows == len(pdf)
        assert estimates == pytest.approx(
            [pdf.groupby(keys).ngroups for keys in grains], rel=0.03
        )


def test_estimates_are_invariant_to_duplicates_and_row_order(spark):
    df = spark.range(90_000).selectExpr(
        "DATE '2020-01-01' + int(id % 60) AS date",
        "id AS store_nbr",
        "'TEA' AS family",
        "1D AS sales",
    )
    baseline = sorted(estimate_active_counts(df.coalesce(1)).collect())
    assert sorted(estimate_active_counts(df.union(df).repartition(5)).collect()) == [
        (period, 2 * n_rows, *estimates) for period, n_rows, *estimates in baseline
    ]
    assert baseline[-1].approx_stores == pytest.approx(90_000, rel=0.03)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    history_pdf = pd.read_parquet(f"{data_dir}/sales_history.parquet").dropna(
        subset="sales"
    )
    sales_by_family = dict(list(history_pdf.groupby("family").sales))
    actual = exploration.approx_sales_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * len(sales_by_family)
    for family, percent, n_values, value in actual:
        sales = sales_by_family[family].to_numpy()
        assert n_values == len(sales) and value in sales
        assert (
            100 * np.mean(sales < value) - 0.5
            <= percent
            <= 100 * np.mean(sales <= value) + 0.5
        )


def test_scores_before_and_after_clipping(spark):
    df = spark.createDataFrame(
        [(0.0, -1.0), (3.0, 1.0)], "sales double, pred_sales double"
    )
    scores = accuracy.accuracy(df, strict=True).first()
    assert scores == pytest.approx((2, 0, 0, 1.581139, 1.414214, 0.490129), abs=1e-6)


@pytest.mark.parametrize("row", [(None, 1.0), (1.0, None), (-1.0, 1.0)])
def test_strict_scoring_raises_on_invalid_row(spark, row):
    df = spark.createDataFrame([(1.0, 1.0), row], "sales double, pred_sales double")
    with pytest.raises(SparkRuntimeException, match="Cannot score sales"):
        accuracy.accuracy(df, strict=True).collect()


def test_ranks_custom_segments_with_overlapping_best_and_worst_lists(spark):
    rows = [("a", 0.0, 3.0), ("b", 0.0, 2.0), ("c", 0.0, 1.0), (None, 0.0, 9.0)]
    predictions_df = spark.createDataFrame(
        rows, "shelf string, sales double, pred_sales double"
    )
    ranked_df = accuracy.error_by_segment(
        predictions_df, (), 2, {"shelf": F.col("shelf")}
    )
    flags = (
        ranked_df.orderBy("worst_rank")
        .select("group_value", "in_worst", "in_best")
        .collect()
    )
    assert flags == [("a", True, False), ("b", True, True), ("c", False, True)]


def test_error_report_writes_best_and_worst_segments(spark, sample_dir, tmp_path):
    report_df = forecast_error_report(spark, sample_dir, str(tmp_path))
    output_dir = Output(spark, f"{tmp_path}/forecast_error_report").current()
    for name in ("worst", "best"):
        expected = report_df.where(f"in_{name}").drop("in_worst", "in_best")
        actual = read_csv(spark, f"{output_dir}/{name}", dict(expected.dtypes))
        assert_same_rows(actual.toArrow(), expected.toArrow())


def test_error_report_raises_on_missing_forecasts_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="past_forecasts"):
        forecast_error_report(spark, str(tmp_path))


def test_exploration_report_writes_chart_tables(spark, awkward_dir, tmp_path):
    exploration.sales_exploration_report(spark, awkward_dir, str(tmp_path))
    output_dir = Output(spark, f"{tmp_path}/exploration_report").current()
    table_names = (
        "daily_sales_averages sales_histogram store_type_counts daily_transactions"
    )
    for name in [*table_names.split(), "oil_price_series"]:
        actual = spark.read.parquet(f"{output_dir}/{name}").toArrow()
        assert_same_rows(actual, run_statement(load_statement(name), awkward_dir))
