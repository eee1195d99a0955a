"""Tests for per-series and per-store models against NumPy reference implementations."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from shelfcast.models.clustering import WEEKDAY_SHARE_COLUMNS, cluster_stores
from shelfcast.models.selection import select_best_methods
from shelfcast.plans.demand import queries as demand
from shelfcast.plans.forecasting import queries as forecasting
from tests.awkward import day
from tests.by_hand import rmse, run_named_statement

STEPS = range(1, 17)


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def daily_totals(pdf):
    totals = pdf.groupby(pd.to_datetime(pdf.date)).sales.sum()
    return totals.resample("D").sum().to_numpy(), pdf.date.max()


def assert_close(result_df, n_keys, expected):
    actual = {row[:n_keys]: row[n_keys:] for row in result_df.collect()}
    assert actual.keys() == expected.keys()
    arrays = [
        np.array([rows[key] for key in expected], float) for rows in (actual, expected)
    ]
    np.testing.assert_allclose(*arrays, rtol=1e-7, atol=1e-7)


def test_smooth_seasonal_forecast(spark, data_dir):
    expected = {}
    for store, store_pdf in run_named_statement("clean_history", data_dir).groupby(
        "store_nbr"
    ):
        sales, last_date = daily_totals(store_pdf)
        if len(sales) <= 365:
            continue
        time = np.arange(1, len(sales) + 17)
        angles = [2 * np.pi * k * time / 365 for k in (1, 2, 3, 4)]
        harmonics = [*np.sin(angles), *np.cos(angles)]
        design = np.column_stack(
            [time, *[time % 7 == weekday for weekday in range(7)], *harmonics]
        )
        preds = design @ np.linalg.lstsq(design[:-16], sales)[0]
        for step, pred in zip(STEPS, preds[-16:], strict=True):
            expected[store, last_date + dt.timedelta(days=step)] = (
                pred,
                rmse(sales, preds[:-16]),
            )
    assert_close(forecasting.smooth_seasonal_forecast(spark, data_dir), 2, expected)


def test_periodogram(spark, data_dir):
    expected = {}
    for family, family_pdf in run_named_statement("clean_history", data_dir).groupby(
        "family"
    ):
        sales, _ = daily_totals(family_pdf)
        if (n := len(sales)) < 14:
            continue
        time = np.arange(1, n + 1)
        residuals = sales - np.polyval(np.polyfit(time, sales, 1), time)
        for k in range(1, n // 2 + 1):
            angles = 2 * np.pi * k * time / n
            power = (
                (residuals @ np.cos(angles)) ** 2 + (residuals @ np.sin(angles)) ** 2
            ) / n
            expected[family, k] = (n / k, power)
    assert_close(demand.family_periodogram(spark, data_dir), 2, expected)


def test_selects_best_method_for_each_demand_pattern(table):
    patterns = {
        "FLAT": [4.0] * 800,
        "WEEKLY": [10.0 * (n % 7) for n in range(800)],
        "YEARLY": [float(n % 365 * 37 % 101) for n in range(800)],
        "JUMPS AT THE END": [0.0] * 784 + [np.e - 1] * 14 + [None, -5.0],
    }
    rows = [
        (day(n), 1, name, patterns[name][n], 0) for name in patterns for n in range(800)
    ]
    rows = [(day(799), 1, "FLAT", 99.0, 0), *rows, (day(799), 1, "NEW", 1.0, 0)]
    history_df = table(
        "sales_history", [(row_id, *row) for row_id, row in enumerate(rows)]
    )
    selected = {row.family: row for row in select_best_methods(history_df).collect()}
    expected_methods = {
        "FLAT": "intermittent",
        "WEEKLY": "smoothing",
        "YEARLY": "seasonal",
    }
    for family, method in expected_methods.items():
        assert selected[family].best_method == method
        assert selected[family][f"{method}_rmsle"] == pytest.approx(0, abs=1e-9)
    assert selected["JUMPS AT THE END"][2:6] == pytest.approx((14, 1, 1, 1))
    assert selected["NEW"][2:] == (1, None, None, None, None)


def test_gap_before_holdout_does_not_exclude_methods(table):
    rows = [(n, day(n), 1, "WEEKLY", 10.0 * (n % 7), 0) for n in range(800) if n != 783]
    (selected,) = select_best_methods(table("sales_history", rows)).collect()
    assert selected.best_method == "smoothing"
    assert (
        selected.smoothing_rmsle == pytest.approx(0, abs=1e-9)
        and selected.seasonal_rmsle > 0
    )


def test_stores_are_assigned_to_nearest_centroid(spark, sample_dir):
    stores = demand.store_clustering(spark, sample_dir).toArrow().to_pandas()
    stores = stores.set_index("store_nbr").sort_index()
    sales_pdf = run_named_statement("clean_history", sample_dir).query("sales > 0")
    totals = sales_pdf.groupby(
        ["store_nbr", pd.to_datetime(sales_pdf.date).dt.weekday]
    ).sales.sum()
    shares = (
        (totals / totals.groupby("store_nbr").sum()).unstack(fill_value=0).to_numpy()
    )
    assert stores[list(WEEKDAY_SHARE_COLUMNS)].to_numpy() == pytest.approx(shares)
    assert list(stores.group_nbr.unique()) == [0, 1, 2, 3]
    centroids = (
        stores.groupby("group_nbr")[list(WEEKDAY_SHARE_COLUMNS)].mean().to_numpy()
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(stores.group_nbr)
    assert list(stores.distance) == pytest.approx(distances.min(axis=1))


def test_cluster_count_does_not_exceed_distinct_profiles(table):
    rows = [
        (store, day(store % 2), store, "TEA", 1.0 + store, 0) for store in range(1, 7)
    ]
    assignments = (
        cluster_stores(table("sales_history", rows)).orderBy("store_nbr").collect()
    )
    assert [(row.group_nbr, row.distance) for row in assignments] == [
        (0, 0),
        (1, 0),
    ] * 3


def test_outlier_stores_do_not_cause_empty_clusters(table):
    rows = [
        (day(n), store, "TEA", 1e6 + store * n, 0)
        for store in range(9)
        for n in range(7)
    ]
    rows += [(day(0), 20, "TEA", 1.0, 0), (day(0), 8, "JAM", 1e4, 0)]
    history_df = table(
        "sales_history", [(row_id, *row) for row_id, row in enumerate(rows)]
    )
    assert {row.group_nbr for row in cluster_stores(history_df).collect()} == {
        0,
        1,
        2,
        3,
    }
