"""Each job consumes an input stream, reads its static tables from the data folder, and returns its
output table once the stream ends. Rerunning a job with the same sink resumes it.
"""

from pyspark.sql import DataFrame, SparkSession
from shelfcast.sources.outputs import Output
from shelfcast.sources.tables import read_table, read_tables
from shelfcast.streaming import enrichment, monitors, standing
from shelfcast.streaming.sinks import Sink


def stream_daily_totals(sales_updates: DataFrame, sink: Sink) -> DataFrame:
    """Maintain daily totals per store, applying corrections and withdrawals."""
    return standing.maintain_daily_totals(sales_updates, sink).finish()


def stream_late_reports(sales_updates: DataFrame, sink: Sink) -> DataFrame:
    """Count reports that arrive too late for the next day's lags, by store and arrival date."""
    return monitors.monitor_delays(sales_updates, sink).finish()


def stream_error_monitor(past_forecasts: DataFrame, sink: Sink) -> DataFrame:
    """Track the weekly error per forecaster and family as scored predictions arrive."""
    return monitors.monitor_errors(past_forecasts, sink).finish()


def stream_enriched_reports(
    spark: SparkSession, data_dir: str, sales_updates: DataFrame, sink: Sink
) -> DataFrame:
    """Append each report once, enriched with store details, oil price, event count and weekday."""
    lookup_tables = read_tables(
        spark, data_dir, "stores", "oil_prices", "holidays_events"
    )
    return enrichment.start_report_enrichment(
        sales_updates, *lookup_tables, sink
    ).finish()


def stream_series_features(
    spark: SparkSession, data_dir: str, sales_updates: DataFrame, sink: Sink
) -> DataFrame:
    """Maintain each series' latest lag and mean features for the next prediction."""
    history_df = read_table(spark, data_dir, "sales_history")
    return standing.maintain_series_features(sales_updates, history_df, sink).finish()


def stream_demand_alerts(
    spark: SparkSession, data_dir: str, sales_updates: DataFrame, sink: Sink
) -> DataFrame:
    """Emit one alert for each report that deviates sharply from its series' trailing mean."""
    history_df = read_table(spark, data_dir, "sales_history")
    return monitors.raise_demand_alerts(sales_updates, history_df, sink).finish()
