"""Left joins from sales to the lookup tables. Unmatched sales rows are always preserved.

Stores and transactions grow with the chain, so a table is broadcast only after a row count or
Spark's own size check. Otherwise Spark shuffles both sides and splits skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.days import build_asof_lookup
from shelfcast.operators.skew import broadcast_if_small
from shelfcast.panel import ROW_ID_COLUMNS
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import SalesInputs

STORE_COLUMNS = ("city", "state", "type", "cluster")

# Stores and events both have a type column. When joined, these become type_x and type_y.
EVENT_COLUMNS = ("type_y", "locale", "locale_name", "transferred")
ENRICHED_COLUMNS = (
    *ROW_ID_COLUMNS,
    "sales",
    "onpromotion",
    "dcoilwtico",
    "city",
    "state",
    "type_x",
    "cluster",
    *EVENT_COLUMNS,
    "transactions",
)


def add_oil_price(df: DataFrame, oil_df: DataFrame) -> DataFrame:
    """Add the oil price quoted on the row's exact date."""
    return df.join(oil_df, "date", "left").select(*df.columns, "dcoilwtico")


def add_latest_oil_price(df: DataFrame, oil_df: DataFrame) -> DataFrame:
    """Add the latest oil price as of the row's date, with its ``price_date`` and ``age_days``."""
    quotes_df = oil_df.filter(F.col("dcoilwtico").isNotNull())
    prices_df = materialize(
        build_asof_lookup(quotes_df, (), span=df)
        .select("date", F.col("previous_date").alias("price_date"))
        .join(quotes_df.withColumnRenamed("date", "price_date"), "price_date")
    )
    age = F.datediff("date", "price_date").alias("age_days")
    return df.join(prices_df, "date", "left").select(
        *df.columns, "price_date", "dcoilwtico", age
    )


def _left_join_lookup(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    return df.join(lookup_df, list(keys), "left").select(
        *df.columns, *lookup_df.drop(*keys).columns
    )


def add_store_attributes(
    df: DataFrame, stores_df: DataFrame, type_as: str = "type"
) -> DataFrame:
    """Add the store's city, state, type, cluster and any other attributes."""
    return _left_join_lookup(
        df, stores_df.withColumnRenamed("type", type_as), "store_nbr"
    )


def add_events(df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Join events on date, regardless of location. Each matching event produces a row."""
    joined_df = df.join(events_df.withColumnRenamed("type", "type_y"), "date", "left")
    return joined_df.select(*df.columns, *EVENT_COLUMNS)


def add_event_count(df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Add ``n_events``, the number of events on the row's date."""
    counts_df = events_df.groupBy("date").agg(
        F.count("*").cast("int").alias("n_events")
    )
    n_events = F.coalesce("n_events", F.lit(0)).alias("n_events")
    return df.join(counts_df, "date", "left").select(*df.columns, n_events)


def add_transactions(df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Add the store's daily transaction count. Duplicate join keys produce multiple rows."""
    return _left_join_lookup(df, transactions_df, "date", "store_nbr")


def with_fan_out(df: DataFrame, inputs: SalesInputs) -> DataFrame:
    """Compute each sales row's join fan-out without generating the joined rows.

    ``n_with_receipts`` is the row count after joining transactions, and ``n_enriched`` after also
    joining events. Only the few store-days with duplicate records are joined.
    """
    store_days = inputs.transactions.groupBy("date", "store_nbr")
    duplicates_df = store_days.agg(F.count("*").alias("n_with_receipts")).filter(
        "n_with_receipts > 1"
    )
    duplicates_df = broadcast_if_small(materialize(duplicates_df))
    counts_df = add_event_count(add_transactions(df, duplicates_df), inputs.events)
    n_enriched = F.col("n_with_receipts") * F.greatest("n_events", F.lit(1))
    return counts_df.fillna(1, "n_with_receipts").withColumn("n_enriched", n_enriched)


def enrich_sales(inputs: SalesInputs) -> DataFrame:
    """Join all four lookup tables to the sales, producing one row per combination of matches.

    Transactions exceed the broadcast threshold first, so they are joined while rows are narrow.
    """
    df = add_transactions(inputs.history, inputs.transactions)
    df = add_oil_price(df, inputs.oil)
    df = add_store_attributes(df, inputs.stores, type_as="type_x")
    return add_events(df, inputs.events).select(*ENRICHED_COLUMNS)
