"""Streaming tests with one file per micro-batch and restarts in between. All data is synthetic."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.plans.streams import queries as streams
from shelfcast.streaming import enrichment, monitors, standing
from shelfcast.streaming.feeds import read_parquet_stream
from shelfcast.streaming.sinks import Sink
from tests.awkward import as_arrow, generate_edge_case_tables, day
from tests.faults import crash_before_publishing


def make_report(update_id, received_day, date, sales, family="TEA", withdrawn=False):
    received_at = dt.datetime.combine(day(received_day), dt.time(23, 30))
    return (update_id, received_at, day(date), 1, family, sales, 2, withdrawn)


@pytest.fixture
def sink(tmp_path):
    return Sink(str(tmp_path / "stream"))


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes one file per batch and streams the source directory."""
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def write_batches(*batches, name="sales_updates"):
        for rows in batches:
            pq.write_table(
                as_arrow(name, rows),
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            )
        return read_parquet_stream(spark, str(source_dir), name, files_per_batch=1)

    return write_batches


def test_daily_totals_reflect_corrections_and_withdrawals(arrive, sink):
    def collect_totals(*batches):
        return [
            row[2:]
            for row in streams.stream_daily_totals(arrive(*batches), sink).collect()
        ]

    assert collect_totals() == []
    first = make_report(1, 1, 0, 5.0)
    assert collect_totals([first, make_report(2, 1, 0, math.nan, "JAM")], [first]) == [
        (2, 5, 4)
    ]
    assert collect_totals(
        [make_report(3, 1, 0, 7.0), make_report(4, 2, 0, None, "JAM", True)]
    ) == [(1, 7, 2)]
    assert (
        collect_totals(
            [make_report(5, 9, 0, None, withdrawn=True)], [make_report(6, 3, 0, 8.0)]
        )
        == []
    )


def test_failed_batch_is_replayed_after_restart(arrive, sink):
    streams.stream_daily_totals(arrive([make_report(1, 1, 0, 5.0)]), sink)
    with crash_before_publishing("table/v000002"), pytest.raises(
        StreamingQueryException
    ):
        streams.stream_daily_totals(arrive([make_report(2, 1, 0, 6.0, "JAM")]), sink)
    assert streams.stream_daily_totals(arrive(), sink).collect() == [
        (day(0), 1, 2, 11, 4)
    ]


def test_features_fall_back_to_earlier_dates_after_withdrawals(arrive, sink, table):
    rows = [(n, day(n), 1, "TEA", float(n), 0) for n in range(100)]
    history_df = table("sales_history", [*rows, (100, day(0), 1, "JAM", 1.0, 0)])

    def collect_features(*batches):
        result_df = standing.maintain_series_features(
            arrive(*batches), history_df, sink
        ).finish()
        return {row.family: row[2:] for row in result_df.collect()}

    assert collect_features() == {
        "TEA": (day(99), 99, 93, 86, 96, 84.5),
        "JAM": (day(0), 1, None, None, None, None),
    }
    withdrawals = [make_report(n, 101, n, None, withdrawn=True) for n in range(50, 100)]
    withdrawals.append(make_report(1, 101, 0, None, "JAM", True))
    assert collect_features(withdrawals) == {"TEA": (day(49), 49, 43, 36, 46, 34.5)}
    stale = make_report(2, 100, 99, 5.0)
    new_day = make_report(3, 100, 100, None)
    assert collect_features([stale, new_day]) == {
        "TEA": (day(100), None, 44, 37, None, None)
    }


def test_checkpointed_state_deduplicates_across_restarts(arrive, sink, tmp_path):
    late = make_report(1, 700, 0, 1.0)
    streams.stream_late_reports(arrive([late, make_report(2, 700, 699, 1.0)]), sink)
    counts_df = streams.stream_late_reports(
        arrive([late, make_report(3, 700, 701, 0, "JAM", True)]), sink
    )
    assert counts_df.collect() == [(1, day(700), 3, 1, 1, 700)]
    assert any(tmp_path.glob("stream/checkpoint/state/**/*.changelog"))


def test_error_monitor_updates_after_each_batch(arrive, sink):
    def make_forecast(sales, predicted):
        return ("tool", day(3), 1, "TEA", sales, predicted)

    stream_df = arrive([make_forecast(0.0, -1.0)], name="past_forecasts")
    monitor = monitors.monitor_errors(stream_df, Sink(sink.folder, "100 milliseconds"))
    try:
        monitor.query.processAllAvailable()
        assert monitor.table().first()[2:] == (day(1), 1, 1, 0, 0)
        arrive(
            [make_forecast(3.0, 1.0), make_forecast(-5.0, 1.0)], name="past_forecasts"
        )
        monitor.query.processAllAvailable()
        assert monitor.table().first()[3:] == pytest.approx(
            (3, 2, 1.414214, 0.490129), abs=1e-6
        )
    finally:
        monitor.query.stop()


def test_reports_are_enriched_exactly_once(arrive, sink, table):
    dimensions = (
        table("stores", [(1, "Town", None, "A", 4)]),
        table("oil_prices", [(day(1), 55.5)]),
        table(
            "holidays_events", [(day(1), "Event", "Local", "Elsewhere", None, None)] * 2
        ),
    )
    first = make_report(1, 2, 1, 5.0)
    enrichment.start_report_enrichment(
        arrive([first, first]), *dimensions, sink
    ).finish()
    stream_df = arrive(
        [first, make_report(2, 2, 2, 6.0), make_report(3, 2, 1, None, withdrawn=True)]
    )
    rows = sorted(
        enrichment.start_report_enrichment(stream_df, *dimensions, sink)
        .finish()
        .collect()
    )
    store_attrs = ("Town", None, "A", 4)
    assert [row[7:] for row in rows] == [
        (*store_attrs, 55.5, 2, 0),
        (*store_attrs, None, 0, 1),
    ]


def test_alerts_only_on_outliers_for_new_dates(arrive, sink, table):
    rows = [(n, day(n), 1, "TEA", 9.0, 0) for n in range(30)]
    history_df = table(
        "sales_history", rows + [(50 + n, day(n), 1, "JAM", 9.0, 0) for n in range(29)]
    )
    spike = make_report(1, 31, 30, 99.0)
    drop = make_report(2, 31, 30, 0.0)
    non_alerting = [
        make_report(3, 31, 30, 20.0),
        make_report(4, 31, 29, 99.0),
        make_report(5, 31, 30, 99.0, "JAM"),
    ]
    monitors.raise_demand_alerts(
        arrive([spike, *non_alerting]), history_df, sink
    ).finish()
    alerts_df = monitors.raise_demand_alerts(
        arrive([spike, drop]), history_df, sink
    ).finish()
    actual = sorted(alerts_df.select("update_id", "log_error").collect())
    assert actual == [
        (1, pytest.approx(math.log(10))),
        (2, pytest.approx(-math.log(10))),
    ]


def test_history_snapshot_is_range_partitioned_by_store_in_one_shuffle(
    table, sink, stored_plans
):
    history_df = table(
        "sales_history", [(n, day(n // 40), n % 40, "TEA", 1.0, 0) for n in range(120)]
    )
    snapshot = standing._get_history_snapshot(history_df, sink)
    assert stored_plans[-1].count("Exchange rangepartitioning") == 1
    assert "], true, 0" not in stored_plans[-1]
    stores = sorted(
        pq.read_table(path)["store_nbr"].to_pylist() for path in snapshot.inputFiles()
    )
    assert [store for part in stores for store in sorted(part)] == [
        n // 3 for n in range(120)
    ]
