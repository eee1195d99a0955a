"""Streaming monitors for forecast error, late reports and demand anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import week_start
from shelfcast.functions.metrics import log_error
from shelfcast.functions.values import clip_at_zero
from shelfcast.operators.accuracy import error_scores, is_scorable
from shelfcast.operators.horizon import latest_values
from shelfcast.operators.lags import RowLags
from shelfcast.panel import SERIES_KEY
from shelfcast.sources.scratch import materialize
from shelfcast.streaming.sinks import RunningStream, Sink


def monitor_errors(forecasts: DataFrame, sink: Sink) -> RunningStream:
    """Maintain weekly RMSE and RMSLE per forecaster and family, computed over the same rows."""
    keys = ["forecaster", "family", "week_start"]
    weekly_groups = forecasts.withColumns(
        {
            "week_start": week_start("date"),
            "sales": F.when(is_scorable(), F.col("sales")),
        }
    ).groupBy(keys)
    counts = [F.count("*").alias("n_rows"), F.count("sales").alias("n_scored")]
    return sink.upsert(weekly_groups.agg(*counts, *error_scores()), keys)


def monitor_delays(
    reports: DataFrame, sink: Sink, allowed_days: int = 1
) -> RunningStream:
    """Count reports delayed by more than ``allowed_days``, per store and received date."""
    keys = ["store_nbr", "received_date"]
    delays = reports.withColumn(
        "received_date", F.col("received_at").cast("date")
    ).select(
        "update_id",
        *keys,
        "withdrawn",
        F.datediff("received_date", "date").alias("delay")
    )
    daily_stats = (
        delays.dropDuplicates(["update_id"])
        .groupBy(keys)
        .agg(
            F.count("*").alias("n_reports"),
            F.count_if(F.col("delay") > allowed_days).alias("n_late"),
            F.count_if("withdrawn").alias("n_withdrawn"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    return sink.upsert(daily_stats, keys)


def raise_demand_alerts(
    reports: DataFrame,
    history: DataFrame,
    sink: Sink,
    n_rows: int = 30,
    threshold: float = 1.0,
) -> RunningStream:
    """Alert once per report dated after the history whose absolute log error exceeds ``threshold``.

    Expected sales are the mean of a series' last ``n_rows`` non-null historical sales values;
    series with fewer raise no alerts. Deduplication runs last, so the state holds only alert IDs.
    """
    mean = RowLags(lags={}, means={"mean": n_rows}).after(F.col("values"))["mean"]
    expected_sales = materialize(
        latest_values(history.dropna(subset="sales"), n_rows)
        .filter(F.size("values") == n_rows)
        .select(*SERIES_KEY, clip_at_zero(mean).alias("expected_sales"))
    )
    (history_end,) = history.agg(F.max("date")).first()
    alerts = (
        reports.filter(~F.col("withdrawn") & (F.col("date") > F.lit(history_end)))
        .join(expected_sales, list(SERIES_KEY))
        .select("update_id", "date", *SERIES_KEY, "sales", "expected_sales")
        .withColumn("log_error", log_error("sales", "expected_sales"))
        .filter(F.abs("log_error") > threshold)
    )
    return sink.append(alerts.dropDuplicates(["update_id"]))
