"""Tests for physical plan properties that determine performance at scale."""

from dataclasses import replace

import pytest

from shelfcast.operators.model_tables import (
    EnrichedSizes,
    boosting_candidates,
    boosting_table,
)
from shelfcast.operators.profile import column_checksums
from shelfcast.operators.skew import TASK_ROWS_SETTING
from shelfcast.plans.catalog import JOBS
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import SalesInputs
from tests.awkward import day, write_tables
from tests.compare import assert_same_rows
from tests.plan_checks import get_validated_plan
from tests.settings import configured


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        JOBS[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "calendar_day_lags",
        "demand_pattern_classes",
        "lag_rolling_features",
        "sales_outliers",
        "series_autocorrelation",
        "series_gap_fill",
        "zero_sales_runs",
    ],
)
def test_series_are_shuffled_and_sorted_once(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize("name", ["calendar_day_lags", "lag_rolling_features"])
def test_sort_partitions_scale_with_row_count(spark, tmp_path, name):
    n_tasks = spark.sparkContext.defaultParallelism + 9
    history = [(n, day(n // 5), n % 5, "TEA", float(n), 0) for n in range(10 * n_tasks)]
    data_dir = write_tables(tmp_path, sales_history=history)
    with configured(spark, TASK_ROWS_SETTING, "10"):
        repartitioned_df = JOBS[name](spark, data_dir)
    assert (
        repartitioned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    assert repartitioned_df.rdd.getNumPartitions() == n_tasks
    assert_same_rows(repartitioned_df.toArrow(), JOBS[name](spark, data_dir).toArrow())


def test_broadcast_joins_respect_auto_broadcast_threshold(spark, plan_of):
    assert "Exchange hashpartitioning" not in plan_of("enriched_sales")
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "Broadcast" not in plan_of("enriched_sales")


def test_sales_are_shuffled_before_dimension_joins(spark, awkward_dir):
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_validated_plan(JOBS["enriched_sales"](spark, awkward_dir))
    *_, first_join = [line for line in plan.splitlines() if "Join" in line]
    assert "date" in first_join and "store_nbr" in first_join


def test_random_holdout_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of("random_holdout")


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "10, Partial" in plan_of("largest_forecast_misses")
    assert "Exchange hashpartitioning" not in plan_of("lag_preview")


def test_filters_on_doubles_are_pushed_down(plan_of):
    assert "LessThan(pred_sales,0.0)" in plan_of("negative_forecasts")
    assert "GreaterThan(sales,0.0)" in plan_of("approx_active_counts")


def test_cross_join_is_detected_on_materialization(spark):
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


@pytest.mark.parametrize(
    ("name", "n_scans"), [("boosting_feature_table", 2), ("label_dictionary", 1)]
)
def test_sales_history_has_no_redundant_scans(
    spark, sample_dir, stored_plans, name, n_scans
):
    stored_plans.clear()
    with configured(spark, "spark.sql.maxMetadataStringLength", "1000"):
        JOBS[name](spark, sample_dir)
    assert "".join(stored_plans).count("sales_history.parquet") == n_scans
    assert not any("SortMergeJoin" in plan for plan in stored_plans)


def test_skew_detection_accounts_for_join_fanout(spark, tmp_path, crowded):
    data_dir = write_tables(
        tmp_path,
        sales_history=[(n, day(n % 2), n % 2, "TEA", 1.0, 0) for n in range(8)],
        store_transactions=[(day(1), 1, 5)] * 4,
        holidays_events=[(day(1), "Event", None, None, None, None)] * 4,
    )
    inputs = SalesInputs.read(spark, data_dir)
    is_skewed = EnrichedSizes.measure(inputs).crowding().condition
    assert {row.store_nbr for row in inputs.history.filter(is_skewed).collect()} == {1}


def test_series_are_repartitioned_before_correlation_aggregation(spark, awkward_dir):
    plan = get_validated_plan(JOBS["demand_driver_correlations"](spark, awkward_dir))
    aggregate_subplan = plan[plan.index("partial_covar_pop") :]
    assert "Exchange hashpartitioning(store_nbr" in aggregate_subplan


def test_checksums_do_not_expand_rows_per_column(spark):
    df = spark.createDataFrame(
        [(1, "ab"), (1, "ab"), (2, None)], "count long, value string"
    )
    checksums_df = column_checksums(df)
    assert "Expand" not in get_validated_plan(checksums_df)
    assert sorted(checksums_df.collect()) == [
        ("count", 3, 3, 2, None),
        ("value", 3, 2, 1, 4),
    ]


def test_transactions_join_and_lags_share_one_sales_shuffle(spark, awkward_dir):
    inputs = SalesInputs.read(spark, awkward_dir)
    merge_inputs = replace(inputs, transactions=inputs.transactions.hint("merge"))
    rows_per_task = inputs.history.count() // (
        spark.sparkContext.defaultParallelism + 1
    )
    with configured(spark, TASK_ROWS_SETTING, str(rows_per_task)):
        plan = (
            boosting_candidates(merge_inputs)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        features_df, _ = boosting_table(merge_inputs)
    spark.conf.unset("spark.sql.requireAllClusterKeysForCoPartition")
    assert (plan.count("SortMergeJoin"), plan.count("Exchange hashpartitioning")) == (
        1,
        2,
    )
    assert_same_rows(features_df.toArrow(), boosting_table(inputs)[0].toArrow())
