"""Demand analyses that guide feature and model selection for each series."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import clustering, harmonics, level_shifts
from shelfcast.operators import demand, events
from shelfcast.operators.days import resample_daily_totals
from shelfcast.sources.tables import read_table, read_tables


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each family's sales on national, regional and local event days to a week earlier."""
    tables = read_tables(spark, data_dir, "sales_history", "stores", "holidays_events")
    return events.event_uplift(*tables)


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' sales uplift on promotion, overall and per promoted item."""
    return demand.promotion_effect(read_table(spark, data_dir, "sales_history"))


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's sales relative to its mean by weekday, day of month, week and month."""
    return demand.calendar_indices(read_table(spark, data_dir, "sales_history"))


def demand_driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' sales with promotions, the oil price and store transactions."""
    tables = read_tables(
        spark, data_dir, "sales_history", "oil_prices", "store_transactions"
    )
    return demand.exogenous_correlations(*tables)


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' sales autocorrelation at lags of a day, a week, two weeks and a year."""
    return demand.autocorrelations(read_table(spark, data_dir, "sales_history"))


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify series as smooth, erratic, intermittent or lumpy to show where lag features help."""
    return demand.classify_demand_patterns(read_table(spark, data_dir, "sales_history"))


def family_periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the periodogram of each family's daily sales."""
    totals = resample_daily_totals(
        read_table(spark, data_dir, "sales_history"), ["family"]
    )
    return harmonics.periodogram(totals, ["family"])


def store_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into four clusters by weekly pattern, as an alternative to the provided ones."""
    return clustering.cluster_stores(read_table(spark, data_dir, "sales_history"))


def series_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each series' level shift dates and the start of its current stable period."""
    return level_shifts.find_level_shifts(read_table(spark, data_dir, "sales_history"))
