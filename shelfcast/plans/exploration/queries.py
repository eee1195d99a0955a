"""Overview figures and the tables behind the exploration charts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import as_flag
from shelfcast.operators import demand, distributions, profile
from shelfcast.operators.enrich import add_store_attributes, enrich_sales
from shelfcast.operators.reshape import union_with_labels
from shelfcast.session import run_concurrently
from shelfcast.sources.files import write_table
from shelfcast.sources.outputs import Output
from shelfcast.sources.tables import SalesInputs, read_table, read_tables


def sales_key_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stores, families, rows and dates the history has, and when it starts and ends."""
    return profile.compute_summary_metrics(read_table(spark, data_dir, "sales_history"))


def daily_sales_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales and promoted items per date, over all stores and families."""
    return profile.daily_averages(read_table(spark, data_dir, "sales_history"))


def sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales values in 50 bins of equal width."""
    return distributions.histogram(
        read_table(spark, data_dir, "sales_history"), "sales"
    )


def store_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of stores of each type, most frequent first."""
    return profile.value_counts(
        read_table(spark, data_dir, "stores"), "type", "n_stores"
    )


def daily_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain's till receipts per date."""
    return profile.daily_total(
        read_table(spark, data_dir, "store_transactions"), "transactions"
    )


def oil_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oil price in date order, gaps included."""
    return profile.price_series(read_table(spark, data_dir, "oil_prices"))


def sales_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the key figures and the five chart tables as one report; returns the key figures."""
    parts = (
        sales_key_figures,
        daily_sales_averages,
        sales_histogram,
        store_type_counts,
        daily_transactions,
        oil_price_series,
    )
    with Output.of_job(spark, output_dir, "exploration_report").publish() as folder:

        def write(part: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
            return write_table(part(spark, data_dir), f"{folder}/{part.__name__}")

        key_figures, *_ = run_concurrently(
            spark, [partial(write, part) for part in parts]
        )
    return key_figures


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and number of values of each column of the sales, the stores and their join."""
    history, stores = read_tables(spark, data_dir, "sales_history", "stores")
    tables = {
        "sales_history": history,
        "stores": stores,
        "sales_with_stores": add_store_attributes(history, stores),
    }
    return union_with_labels(
        {name: profile.profile_columns(table) for name, table in tables.items()}
    )


def transferred_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values of the moved-holiday flag in the enriched sales, and the rows behind each."""
    enriched = enrich_sales(SalesInputs.read(spark, data_dir))
    flags = enriched.select(as_flag("transferred").alias("transferred"))
    return profile.value_counts(flags, "transferred", "n_rows")


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many stores, families and series sold anything per month, year and overall."""
    sold = read_table(spark, data_dir, "sales_history", where=F.col("sales") > 0)
    return profile.estimate_active_counts(sold)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family's quartiles and upper tail, which bins of equal width hide."""
    history = read_table(spark, data_dir, "sales_history")
    return distributions.approximate_quantiles(
        history, ["family"], "sales", (25, 50, 75, 90, 99)
    )


def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales by chain, state, city and store, beside the same month a year earlier."""
    return demand.monthly_rollup(
        *read_tables(spark, data_dir, "sales_history", "stores")
    )
