"""Model feature tables, their intermediate steps, and additional features for new models."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_fields, weekend_label
from shelfcast.operators import days, enrich, events, lags, model_tables, peers, splits
from shelfcast.operators.labels import encode_labels, fit_label_encoding
from shelfcast.operators.model_tables import BASELINE_CATEGORIES, BASELINE_NUMBERS
from shelfcast.operators.reshape import union_with_labels
from shelfcast.panel import ROW_ID_COLUMNS, SERIES_KEY
from shelfcast.session import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.outputs import Output
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import SalesInputs, read_table, read_tables


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sales row with the oil price, store attributes, events and store transactions."""
    return enrich.enrich_sales(SalesInputs.read(spark, data_dir))


def label_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the integer code and row count of each string value in the enriched sales."""
    inputs = SalesInputs.read(spark, data_dir)
    dictionary = model_tables.EnrichedSizes.measure(inputs).labels(inputs)
    with Output.of_job(spark, output_dir, "label_dictionary").publish() as publish_dir:
        return files.write_table(dictionary, f"{publish_dir}/dictionary")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sales row's calendar features and the days since the start of the history."""
    history = read_table(spark, data_dir, "sales_history")
    return history.select("id", "date").withColumns(
        {
            **calendar_fields("date"),
            "weekday_vs_weekend": weekend_label("date"),
            "time_idx": F.datediff("date", days.first_date(history)),
        }
    )


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-based lags and trailing means within each series."""
    history = read_table(spark, data_dir, "sales_history")
    return lags.MONTHLY_LAGS.add_to(history.select(*ROW_ID_COLUMNS, "sales"))


def lag_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the sorted, enriched panel with lags, for manual inspection."""
    return model_tables.first_lagged_rows(SalesInputs.read(spark, data_dir))


def boosting_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 24 label-encoded features for all complete rows, with the time split."""
    features, _ = model_tables.boosting_table(SalesInputs.read(spark, data_dir))
    return features


def baseline_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 13 baseline features and the time split for rows after each series' first week."""
    return model_tables.build_baseline_table(
        *read_tables(spark, data_dir, "sales_history", "stores")
    )


def time_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 80% date cutoff and the train/validation row counts for both feature tables."""
    inputs = SalesInputs.read(spark, data_dir)
    tables = {
        "boosting_feature_table": model_tables.boosting_rows(inputs),
        "baseline_feature_table": model_tables.get_baseline_rows(inputs.history),
    }
    return union_with_labels(
        {name: splits.describe_time_split(df) for name, df in tables.items()}
    )


def ordered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 20% of the boosting table, ordered by store, family and date.

    This evaluates on unseen stores; it is not a time-based split.
    """
    order_by = model_tables.PANEL_ORDER
    inputs = SalesInputs.read(spark, data_dir)
    df = model_tables.boosting_rows(inputs).select(*order_by)
    encoded = encode_labels(df, fit_label_encoding(inputs.history.select("family")))
    split = splits.with_ordered_holdout(materialize(encoded, compact=True), order_by)
    return split.select("position", "id", *SERIES_KEY, "date", "is_holdout")


def random_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a reproducible random sample of exactly 30% of the sales rows."""
    history = read_table(spark, data_dir, "sales_history")
    return splits.with_random_holdout(history.select(*ROW_ID_COLUMNS))


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to daily frequency, filling missing days with zeros."""
    return days.resample_daily(read_table(spark, data_dir, "sales_history"))


def calendar_day_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-day lags and trailing means, with one row per series and day."""
    return lags.lags_by_calendar_day(read_table(spark, data_dir, "sales_history"))


def local_holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-day and nearest event features by location for past and future store-days."""
    history, horizon = read_tables(spark, data_dir, "sales_history", "sales_horizon")
    df = history.unionByName(horizon, allowMissingColumns=True)
    return events.event_features(
        df, *read_tables(spark, data_dir, "stores", "holidays_events")
    )


def oil_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each sales row to the latest known oil price, so weekends also have a price."""
    history, oil_prices = read_tables(spark, data_dir, "sales_history", "oil_prices")
    return enrich.add_latest_oil_price(history.select("id", "date"), oil_prices)


def peer_group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute previous-day sales of each row's family in the other stores of its cluster."""
    return peers.previous_day_peer_sales(
        *read_tables(spark, data_dir, "sales_history", "stores")
    )
