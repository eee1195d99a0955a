"""Data quality checks on the sales panel and model inputs, to run before relying on a model."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import distributions, model_tables, quality
from shelfcast.sources.tables import SalesInputs, read_table, read_tables


def panel_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each series for gaps, duplicates, late rows and bad values, which distort row lags."""
    return quality.audit_series(
        *read_tables(spark, data_dir, "sales_history", "stores")
    )


def null_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows dropped from the boosting table for nulls, by cause, store and weekend flag."""
    return model_tables.dropped_row_audit(SalesInputs.read(spark, data_dir))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-to-validation drift in each family's sales, promotions and weekly lag."""
    baseline_df = model_tables.build_baseline_table(
        read_table(spark, data_dir, "sales_history")
    )
    return distributions.measure_drift(
        baseline_df, ["family"], ["sales", "onpromotion", "lag7"]
    )


def zero_sales_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely stock-outs (a week or more of zero sales), with each series' prior sales."""
    return quality.find_zero_sales_runs(read_table(spark, data_dir, "sales_history"))


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that are outliers relative to the previous 30 rows of their series."""
    return quality.find_outliers(read_table(spark, data_dir, "sales_history"))


def store_closure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a store had no sales, distinguishing closures from missing reports."""
    tables = read_tables(spark, data_dir, "sales_history", "store_transactions")
    return quality.find_days_without_sales(*tables)


def sales_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's monthly units per transaction and the days the two sources disagree."""
    tables = read_tables(spark, data_dir, "sales_history", "store_transactions")
    return quality.reconcile_with_transactions(*tables)


def family_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled family names, which leave gaps in the correctly named series."""
    return quality.find_family_name_variants(
        read_table(spark, data_dir, "sales_history")
    )
