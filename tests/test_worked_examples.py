"""Test queries on small synthetic datasets against hand-computed results. Day 0 is a Sunday."""

import math
from itertools import chain

import pytest

from shelfcast.plans.catalog import JOBS
from tests.awkward import day, write_tables

E = math.e
SKIP = object()
STORES = [
    (1, "Town", "North", "A", 7),
    (2, "Port", "North", "B", 7),
    (3, None, "South", "A", 8),
]


def series(values, store=1, family="TEA", first=0, promotions=None):
    """Build daily sales rows starting at day offset ``first``, omitting days marked SKIP."""
    daily_values = zip(values, promotions or [0] * len(values), strict=True)
    rows = [(day(n), store, family, *row) for n, row in enumerate(daily_values, first)]
    return [row for row in rows if SKIP not in row]


def concat_with_ids(*row_lists):
    return [(row_id, *row) for row_id, row in enumerate(chain(*row_lists))]


def event(day_offset, locale="National", locale_name=None, transferred=False):
    return (day(day_offset), "Holiday", locale, locale_name, None, transferred)


def make_forecast(day_offset, sales, pred_sales, forecaster="a", store=1):
    return (forecaster, day(day_offset), store, "TEA", sales, pred_sales)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a job and checks selected output columns, ignoring row order."""

    def assert_job_output(job_name, columns, expected, where="true", **tables):
        result_df = JOBS[job_name](
            spark, write_tables(tmp_path, **{"stores": STORES} | tables)
        )
        actual = [
            tuple(row)
            for row in result_df.filter(where).select(columns.split()).collect()
        ]
        assert len(actual) == len(expected), actual
        for row in expected:
            approx_row = tuple(
                pytest.approx(x) if isinstance(x, float | int) else x for x in row
            )
            assert approx_row in actual

    return assert_job_output


def test_enriched_sales_fans_out_on_duplicate_event_and_transaction_keys(expect):
    expect(
        "enriched_sales",
        "id dcoilwtico city locale transactions",
        [(0, 50, "Town", "National", 9)] * 2
        + [(0, 50, "Town", "Local", 9)] * 2
        + [(1, None, None, None, None)],
        sales_history=concat_with_ids(series([1]), series([2], store=9, first=1)),
        oil_prices=[(day(0), 50)],
        holidays_events=[event(0), event(0, "Local", "Elsewhere")],
        store_transactions=[(day(0), 1, 9)] * 2,
    )


@pytest.mark.parametrize("own", [1e17, math.inf])
def test_peer_means_exclude_own_store_with_extreme_sales(expect, own):
    history = concat_with_ids(
        series([own, 0]), series([3, 0], store=2), series([100], store=3)
    )
    columns = "store_nbr n_peer_rows peer_mean_lag_1d"
    where = f"date = '{day(1)}'"
    expect(
        "peer_group_features",
        columns,
        [(1, 1, 3), (2, 1, own)],
        where,
        sales_history=history,
    )
    expect(
        "cold_start_forecast",
        "id basis n_peer_rows pred_sales",
        [(0, "cluster", 1, 3), (1, "family", 2, own / 2), (2, "none", 0, 0)],
        sales_history=history,
        sales_horizon=concat_with_ids(
            [(day(n), s, "TEA", 0) for n, s in [(7, 1), (7, 3), (9, 1)]]
        ),
    )


def test_holiday_uplift_uses_non_event_day_one_week_earlier_as_baseline(expect):
    expect(
        "holiday_uplift",
        "scope n_pairs event_sales base_sales sales_ratio",
        [("National", 1, 8, 1, 8), ("Local", 1, 9, 2, 4.5)],
        sales_history=concat_with_ids(series(range(1, 16))),
        holidays_events=[
            event(7),
            event(14),
            *(event(n, "Local", " TOWN") for n in (7, 8)),
        ],
    )


def test_holiday_features_match_by_locale_and_exclude_transferred_events(expect):
    expect(
        "local_holiday_features",
        "store_nbr is_national is_regional is_local days_since_event days_until_event",
        [(1, False, True, False, 0, 0), (3, False, False, False, 3, None)],
        sales_history=concat_with_ids(
            series([1], first=5), series([1], store=3, first=5)
        ),
        holidays_events=[
            event(2),
            event(5, "Regional", "north"),
            event(6, transferred=True),
        ],
    )


def test_forecast_blend_weights_by_inverse_prior_squared_error(expect):
    earlier = [make_forecast(0, 5, 6), make_forecast(0, 5, 7, "b")]
    later = [
        make_forecast(16, 0, *pred)
        for pred in [(8, "a"), (12, "a"), (-5, "b"), (9, "c")]
    ]
    rows = earlier + later
    expect(
        "forecast_blend", "n_forecasters blended_sales", [(2, 8)], past_forecasts=rows
    )


def test_prediction_intervals_use_calibration_residual_quantiles(expect):
    rows = [make_forecast(0, n, 0) for n in range(1, 41)] + [
        make_forecast(16, n, -1) for n in (1, 2, 38, 39)
    ]
    columns = "n_calibration low_residual high_residual n_test coverage"
    expect(
        "forecast_interval_coverage",
        columns,
        [(40, 2, 38, 4, 0.5)],
        past_forecasts=rows,
    )


def test_bias_uses_signed_errors_and_wape_uses_absolute_errors(expect):
    rows = [make_forecast(0, 6, 9), make_forecast(1, 4, -2), make_forecast(2, None, 5)]
    columns = "n_rows total_sales surplus_units shortfall_units bias wape"
    expect("forecast_bias", columns, [(2, 10, 3, 4, -0.1, 0.7)], past_forecasts=rows)


def test_forecasters_are_compared_only_on_common_dates(expect):
    rows = [
        make_forecast(0, 0, E - 1),
        make_forecast(1, 0, 999),
        make_forecast(0, 0, E**2 - 1, "b"),
    ]
    columns = "n_forecasters n_days best_forecaster best_rmsle runner_up_rmsle"
    expect(
        "best_forecaster_per_series", columns, [(2, 1, "a", 1, 2)], past_forecasts=rows
    )


def test_error_reports_preserve_unclipped_predictions(expect):
    rows = [
        make_forecast(0, E - 1, -3),
        make_forecast(1, 0, E**2 - 1),
        make_forecast(2, -1, 50),
    ]
    columns = "position pred_sales squared_log_error"
    expect(
        "largest_forecast_misses",
        columns,
        [(1, E**2 - 1, 4), (2, -3, 1)],
        past_forecasts=rows,
    )
    columns = "pred_sales clipped_squared_log_error"
    expect("negative_forecasts", columns, [(-3, 1)], past_forecasts=rows)


def test_error_by_context_uses_latest_record_for_promotion_status(expect):
    expect(
        "error_by_context",
        "context group_value rmse",
        [
            ("promotion", "yes", 3),
            ("promotion", "nan", 4),
            ("type", "A", 3),
            ("type", "nan", 4),
        ],
        "context IN ('promotion', 'type')",
        past_forecasts=[make_forecast(0, 0, 3), make_forecast(0, 0, 4, store=9)],
        sales_history=concat_with_ids(series([1]), series([1], promotions=[2])),
    )


def test_feature_drift_is_max_gap_between_train_and_validation_cdfs(expect):
    expect(
        "feature_drift_report",
        "column_name n_train n_validation train_mean validation_mean max_share_gap",
        [
            ("sales", 4, 1, 2, 3, 0.75),
            ("onpromotion", 4, 1, 0, 0, 0),
            ("lag7", 4, 1, 0, 5, 1),
        ],
        sales_history=concat_with_ids(series([0, 0, 0, 0, 5, 0, 0, 1, 1, 2, 4, 3])),
    )


def test_trailing_mean_is_scored_on_last_20_percent(expect):
    history = concat_with_ids(
        series([0] * 11 + [E - 1]), series([4] * 12, family="JAM")
    )
    expected = [("TEA", 1, 1, 1), ("JAM", 1, 0, 2)]
    columns = "family n_rows rmsle worst_rank"
    expect("trailing_mean_error_by_family", columns, expected, sales_history=history)


def test_naive_backtest_uses_week_before_forecast_origin(expect):
    expect(
        "naive_rolling_backtest",
        "method step n_scored rmse",
        [("last_value", 16, 1, 3), ("same_weekday", 16, 1, 8), ("mean_7", 16, 1, 6)],
        sales_history=concat_with_ids(series([*range(1, 8), *[SKIP] * 15, 10])),
    )


def test_panel_audit_counts_each_data_quality_issue(expect):
    expect(
        "panel_quality_audit",
        "n_rows n_repeated_dates n_conflicting_dates n_missing_days longest_gap n_late_rows "
        "n_null_sales n_negative_sales store_known",
        [(6, 2, 1, 3, 2, 2, 1, 1, True)],
        sales_history=concat_with_ids(
            series([1, 2, SKIP, SKIP, None, SKIP, -1]), series([1, 3])
        ),
    )


def test_family_misspellings_map_to_most_frequent_spelling(expect):
    history = concat_with_ids(
        series([1, 1]), series([1], family="tea "), series([1], family="TÉA")
    )
    expect(
        "family_misspellings",
        "family usual_spelling",
        [("tea ", "TEA")],
        sales_history=history,
    )


def test_computes_promotion_uplift_and_demand_driver_correlations(expect):
    history = concat_with_ids(series([2, 2, 5, 11, 99], promotions=[0, 0, 1, 3, None]))
    columns = "n_promoted n_plain promoted_mean plain_mean sales_ratio sales_per_item"
    expect("promotion_uplift", columns, [(2, 2, 8, 2, 4, 3)], sales_history=history)
    expect(
        "demand_driver_correlations",
        "driver n_pairs correlation",
        [("onpromotion", 4, 1), ("dcoilwtico", 3, -1), ("transactions", 1, None)],
        sales_history=history,
        oil_prices=[(day(0), 9), (day(1), 9), (day(2), 8)],
        store_transactions=[(day(0), 1, 5)] * 3,
    )


def test_seasonal_indices_are_relative_to_family_mean(expect):
    expect(
        "seasonal_indices",
        "field_value n_rows seasonal_index",
        [(6, 2, 0.5), (0, 1, 2)],
        "calendar_field = 'dayofweek'",
        sales_history=concat_with_ids(series([1, 8, *[SKIP] * 5, 3])),
    )


def test_autocorrelation_uses_calendar_day_lags(expect):
    history = concat_with_ids(series([0, 5, 0, SKIP, 0, 5, 0, 5, 0]))
    expected = [(1, 6, -1), (7, 2, None), (14, 0, None), (365, 0, None)]
    columns = "lag_days n_pairs correlation"
    expect("series_autocorrelation", columns, expected, sales_history=history)


def test_demand_patterns_are_classified_by_intermittency_and_variability(expect):
    sales = {
        "smooth": [4, 4],
        "intermittent": [4, 0],
        "erratic": [1, 9],
        "lumpy": [1, 9, 0],
    }
    sales["no_sales"] = [0, None]
    history = concat_with_ids(
        *(series(values, family=name) for name, values in sales.items())
    )
    expect(
        "demand_pattern_classes",
        "family pattern",
        [*zip(sales, sales)],
        sales_history=history,
    )


def test_sales_and_transactions_are_joined_on_store_and_date(expect):
    tables = {
        "sales_history": concat_with_ids(
            series([9, 5, 0, SKIP, 1]), series([-1], family="JAM")
        ),
        "store_transactions": [
            (day(0), 1, 4),
            (day(0), 1, 4),
            (day(2), 1, 7),
            (day(3), 1, 0),
        ],
    }
    columns = "n_matched_days n_sales_only_days n_transactions_only_days sales_per_transaction"
    expect("sales_per_transaction", columns, [(1, 2, 1, 2)], **tables)
    closures = [(day(2), 1, "unreported"), (day(3), 0, "closed")]
    expect("store_closure_days", "date n_rows status", closures, **tables)


def test_monthly_rollup_includes_prior_year_sales(expect):
    expect(
        "monthly_sales_rollup",
        "level state n_stores total_sales prior_year_sales",
        [
            ("chain", None, 2, 7, 1),
            ("state", "North", 1, 2, 1),
            ("state", "South", 1, 5, None),
        ],
        "level IN ('chain', 'state') AND year(month_start) = 2020",
        sales_history=concat_with_ids(
            series([1]), series([2], first=370), series([5], 3, first=380)
        ),
    )


def test_missing_date_ends_zero_sales_run(expect):
    history = concat_with_ids(series([2, 4, *[0] * 7, SKIP, *[0] * 6]))
    columns = "start_date end_date n_days prior_mean"
    expect("zero_sales_runs", columns, [(day(2), day(8), 7, 3)], sales_history=history)


def test_outliers_exceed_z_score_of_4_over_trailing_30_rows(expect):
    history = concat_with_ids(
        series([8, 12] * 15 + [19]), series([8, 12] * 15 + [18], family="JAM")
    )
    columns = "family trailing_mean trailing_deviation score"
    expect("sales_outliers", columns, [("TEA", 10, 2, 4.5)], sales_history=history)


def test_boosting_table_drops_first_30_rows_and_rows_with_nulls(expect):
    tables = {
        "sales_history": concat_with_ids(series(range(33))),
        "oil_prices": [(day(30), 50), (day(31), 51)],
        "store_transactions": [(day(30), 1, 5), (day(32), 1, 5)],
        "holidays_events": [event(40)],
    }
    columns = "n_rows n_no_oil n_no_transactions n_no_lags n_kept"
    expect("null_drop_audit", columns, [(24, 22, 22, 21, 1), (9, 9, 9, 9, 0)], **tables)
    columns = (
        "id type_y lag_1 lag_7 lag_14 rolling_mean_7 rolling_mean_30 is_validation"
    )
    expect(
        "boosting_feature_table",
        columns,
        [(30, 0, 29, 23, 16, 26, 14.5, False)],
        **tables,
    )


def test_oil_price_is_forward_filled_but_not_backfilled(expect):
    expect(
        "oil_price_asof",
        "id dcoilwtico age_days",
        [(0, None, None), (1, 50, 0), (2, 50, 1), (3, 50, 2)],
        sales_history=concat_with_ids(series([1] * 4)),
        oil_prices=[(day(1), 50), (day(2), math.nan), (day(4), 60)],
    )
