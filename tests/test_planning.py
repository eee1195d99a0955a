"""Tests for nightly runs, reconciliation and level shifts, using reference implementations."""

import datetime as dt
from functools import cache
from unittest import mock

import numpy as np
import pytest
from shelfcast.models.level_shifts import find_level_shifts
from shelfcast.models.reconciliation import reconcile
from shelfcast.panel import SERIES_DAY_KEY
from shelfcast.plans.forecasting.planning import (
    nightly_forecast_refresh,
    reconciled_forecasts,
)
from shelfcast.sources import files, scratch
from tests.awkward import generate_edge_case_tables, day, write_tables

KEY = list(SERIES_DAY_KEY)


def forbid_fit(model):
    return mock.patch.object(model, "fit", side_effect=RuntimeError("fitted"))


def test_reconciliation_matches_weighted_least_squares(spark):
    bases = {
        (1, "A"): 4.0,
        (1, "B"): -3.0,
        (2, "A"): 30.0,
        (3, "A"): 1.0,
        (3, "B"): 9.0,
    }
    series = [
        (day(n), *key, forecast) for n in (0, 1) for key, forecast in bases.items()
    ]
    stores = [(day(0), 1, 9.0), (day(0), 2, None), (day(0), 3, 2.0), (day(0), 4, 50.0)]
    stores += [(day(1), 2, 30.0)]
    reconciled_pdf = reconcile(
        spark.createDataFrame(
            series, "date date, store_nbr long, family string, forecast double"
        ),
        spark.createDataFrame(stores, "date date, store_nbr long, forecast double"),
        spark.createDataFrame(
            [(day(0), 70.0), (day(5), 1.0)], "date date, forecast double"
        ),
    ).toPandas()
    assert len(reconciled_pdf) == 18
    for _, pdf in reconciled_pdf.groupby("date"):
        summing_matrix = [
            [
                r.level == "chain" or (r.store_nbr == s and r.family in (f, None))
                for s, f in bases
            ]
            for r in pdf.replace({np.nan: None}).itertuples()
        ]
        weights = (1 / np.sqrt(1 + pdf.base_forecast)).fillna(0).to_numpy()
        solution = np.linalg.lstsq(
            summing_matrix * weights[:, None], pdf.base_forecast.fillna(0) * weights
        )
        assert list(pdf.reconciled_forecast) == pytest.approx(
            summing_matrix @ solution[0], abs=1e-9
        )


def test_reconciliation_does_not_materialize_row_ids_or_past_store_totals(
    spark, awkward_dir
):
    with mock.patch.object(
        scratch, "write_table", wraps=files.write_table
    ) as mock_write:
        reconciled_forecasts(spark, awkward_dir)
    written_columns = [call.args[0].columns for call in mock_write.call_args_list]
    (sales_columns,) = [columns for columns in written_columns if "sales" in columns]
    assert "lag7" in sales_columns and "id" not in sales_columns


def reference_min_cost(values):
    penalty = 3 * np.log(len(values)) * max(values.var(), 0.01)

    @cache
    def min_cost_from(start):
        suffix = values[start:]
        split_points = range(30, len(suffix) - 29)
        costs = [
            n * suffix[:n].var() + penalty + min_cost_from(start + n)
            for n in split_points
        ]
        return min([len(suffix) * suffix.var(), *costs])

    return min_cost_from(0)


def test_level_shifts_minimize_segmentation_cost(table):
    rng = np.random.default_rng(2)
    lengths = (1, 29, 59, 60, 61, 175)
    sales = {f"N{n}": np.exp(rng.normal(0, 0.3, n).cumsum() + 3) for n in lengths}
    sales |= {
        "FLAT": np.full(100, 0.1),
        "STEPS": np.repeat([-2.0, 50.0, 9.0], [30, 45, 31]),
    }
    rows = [
        (day(2 * n), 1, name, x, 0) for name in sales for n, x in enumerate(sales[name])
    ]
    ignored = [(day(1), 1, "STEPS", x, 0) for x in (7.0, None)] + [
        (day(3), 1, "STEPS", np.inf, 0)
    ]
    history = [(row_id, *row) for row_id, row in enumerate([*ignored, *rows])]
    shifts_df = find_level_shifts(table("sales_history", history))
    actual = {row.family: row for row in shifts_df.collect()}
    for name, values in sales.items():
        logs = np.log1p(values.clip(min=0))
        assert actual[name][2:4] == pytest.approx(
            (len(logs), reference_min_cost(logs)), abs=1e-9
        )
    assert actual["FLAT"][4:6] == ([], day(0))
    assert actual["STEPS"][4:] == (
        [day(60), day(150)],
        day(150),
        pytest.approx(np.log(10)),
    )


def test_nightly_refresh_does_not_join_on_run_date(spark, awkward_dir, stored_plans):
    stored_plans.clear()
    nightly_forecast_refresh(spark, awkward_dir, last_night=2)
    joins = [
        line for plan in stored_plans for line in plan.splitlines() if "Join" in line
    ]
    assert joins and not any("run_date" in join for join in joins)
