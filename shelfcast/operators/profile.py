"""Data profiling: summary metrics, column statistics and aggregates for overview charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import month_start
from shelfcast.functions.values import sum_or_zero
from shelfcast.operators.ordering import with_ranks
from shelfcast.operators.reshape import aggregate_rows, union_all
from shelfcast.panel import SERIES_KEY

# A Theta sketch retaining the 2^14 smallest hashes has a relative standard error below 1%.
_SKETCH_BITS = 14


def compute_summary_metrics(history: DataFrame) -> DataFrame:
    """Return six labelled KPIs as strings. IDs are 0-based, so the row count is max(id) + 1."""
    kpis = {
        "Number of Stores": F.count_distinct("store_nbr"),
        "Number of Different Products": F.count_distinct("family"),
        "Window Start Date": F.min("date"),
        "Window End Date": F.max("date"),
        "# Rows in Training Set": F.max("id").cast("decimal(20, 0)") + 1,
        "# Date Points in Train Dataset": F.count_distinct("date"),
    }
    return aggregate_rows(
        history,
        [
            {"kpi": F.lit(kpi), "kpi_value": value.cast("string")}
            for kpi, value in kpis.items()
        ],
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and non-null count in a single scan."""
    return aggregate_rows(
        table,
        [
            {
                "column_name": F.lit(name),
                "position": F.lit(position),
                "data_type": F.lit(data_type),
                "n_rows": F.count("*"),
                "n_filled": F.count(name),
            }
            for position, (name, data_type) in enumerate(table.dtypes)
        ],
    )


def column_checksums(table: DataFrame) -> DataFrame:
    """Return exact per-column counts for detecting lost or altered values in a copied table.

    Columns are aggregated separately. In a single aggregation, every distinct value would need
    memory for all columns and their aggregation buffers.
    """

    def compute_checksums(col_name: str, data_type: str) -> DataFrame:
        value, frequency = F.col("value"), F.col("count")
        n_chars = (
            sum_or_zero(F.length(value) * frequency)
            if data_type == "string"
            else F.lit(None)
        )
        counts = table.groupBy(F.col(col_name).alias("value")).count()
        return counts.agg(
            F.lit(col_name).alias("column_name"),
            sum_or_zero(frequency).alias("n_rows"),
            sum_or_zero(F.when(value.isNotNull(), frequency)).alias("n_filled"),
            F.count(value).alias("n_distinct"),
            n_chars.cast("long").alias("n_chars"),
        )

    return union_all(compute_checksums(*column) for column in table.dtypes)


def value_counts(df: DataFrame, col_name: str, count_col: str) -> DataFrame:
    """Count each non-null value of a column; ``position`` 1 is the most frequent."""
    counts = (
        df.dropna(subset=col_name).groupBy(col_name).agg(F.count("*").alias(count_col))
    )
    return with_ranks(counts, (), [F.desc(count_col), col_name], "position")


def daily_averages(history: DataFrame) -> DataFrame:
    """Return the mean sales and mean number of promoted items per date."""
    means = [F.avg(name).alias(f"avg_{name}") for name in ("sales", "onpromotion")]
    return history.groupBy("date").agg(*means)


def daily_total(df: DataFrame, col_name: str) -> DataFrame:
    """Sum a column per date, returning 0 for dates with only null values."""
    return df.groupBy("date").agg(sum_or_zero(col_name).alias(f"total_{col_name}"))


def price_series(oil: DataFrame) -> DataFrame:
    """Return each date's ``position``, raw oil price and price with nulls filled with 0."""
    # The unpartitioned window is safe because there is only one row per date.
    position = F.row_number().over(Window.orderBy("date")).alias("position")
    total = F.zeroifnull("dcoilwtico").alias("price_total")
    return oil.select("date", position, "dcoilwtico", total)


def estimate_active_counts(history: DataFrame) -> DataFrame:
    """Estimate distinct stores, families and series with positive sales by month, year and overall.

    Theta sketches are built once per month and merged for longer periods. A merged sketch retains
    the smallest hashes, so estimates are unaffected by duplicates or row order.
    """
    entity_keys = {
        "stores": ["store_nbr"],
        "families": ["family"],
        "series": SERIES_KEY,
    }
    sketches = [
        F.theta_sketch_agg(F.xxhash64(*keys), _SKETCH_BITS).alias(entity)
        for entity, keys in entity_keys.items()
    ]
    monthly_sketches = (
        history.filter(F.col("sales") > 0)
        .groupBy(month_start("date").alias("month"))
        .agg(F.count("*").alias("n_rows"), *sketches)
    )
    periods = [
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
        F.lit("all"),
    ]
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(entity, _SKETCH_BITS)).alias(
            f"approx_{entity}"
        )
        for entity in entity_keys
    ]
    return (
        monthly_sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("period")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )
