"""Holiday and event features, matched to stores by location.

National events apply to all stores, regional events by state and local events by city.
Holidays transferred to another date are excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import as_flag, normalize_name, divide_if_positive
from shelfcast.operators.days import (
    deduplicate_series_days,
    build_asof_lookup,
    lagged_sales,
)
from shelfcast.panel import DAYS_PER_WEEK
from shelfcast.sources.scratch import materialize

# Store column to use as the join key for each locale, ordered from broadest to narrowest.
PLACE_COLUMNS = {"National": None, "Regional": "state", "Local": "city"}


def _distinct_event_days(events: DataFrame) -> DataFrame:
    """Deduplicate non-transferred events by locale, place and date; place is null if national."""
    place = F.when(F.col("locale") != "National", normalize_name("locale_name"))
    observed = events.filter(as_flag("transferred") == 0)
    return observed.select("locale", place.alias("place"), "date").distinct()


def _with_places(df: DataFrame, stores: DataFrame) -> DataFrame:
    place_cols = [
        normalize_name(name).alias(name) for name in PLACE_COLUMNS.values() if name
    ]
    return df.join(stores.select("store_nbr", *place_cols), "store_nbr", "left")


def _join_locale(
    df: DataFrame, lookup: DataFrame, locale: str, date: str, columns: list[Column]
) -> DataFrame:
    """Left join ``columns`` from one locale's lookup rows on ``date`` and, if applicable, place."""
    join_keys = {date: "date"}
    if PLACE_COLUMNS[locale]:
        join_keys[PLACE_COLUMNS[locale]] = "place"
    key_cols = [F.col(source).alias(name) for name, source in join_keys.items()]
    locale_lookup = lookup.filter(F.col("locale") == locale).select(*key_cols, *columns)
    return df.join(locale_lookup, list(join_keys), "left")


def event_features(df: DataFrame, stores: DataFrame, events: DataFrame) -> DataFrame:
    """Compute locale event flags and days since/until the nearest events per store and date."""
    lookup = materialize(
        build_asof_lookup(_distinct_event_days(events), ["locale", "place"], span=df)
    )
    store_days = _with_places(df.select("store_nbr", "date").distinct(), stores)
    for locale in PLACE_COLUMNS:
        date_diffs = [
            F.datediff("date", "previous_date").alias(f"since_{locale}"),
            F.datediff("next_date", "date").alias(f"until_{locale}"),
        ]
        store_days = _join_locale(store_days, lookup, locale, "date", date_diffs)
    return store_days.select(
        "store_nbr",
        "date",
        *[
            F.col(f"since_{locale}").eqNullSafe(0).alias(f"is_{locale.lower()}")
            for locale in PLACE_COLUMNS
        ],
        F.least(*[f"since_{locale}" for locale in PLACE_COLUMNS]).alias(
            "days_since_event"
        ),
        F.least(*[f"until_{locale}" for locale in PLACE_COLUMNS]).alias(
            "days_until_event"
        ),
    )


def _with_scope(
    df: DataFrame, event_days: DataFrame, date: str, output_col: str
) -> DataFrame:
    """Add the broadest locale with an event for the row's store on ``date``, or null if none."""
    for locale in PLACE_COLUMNS:
        df = _join_locale(df, event_days, locale, date, [F.col("locale").alias(locale)])
    return df.withColumn(output_col, F.coalesce(*PLACE_COLUMNS)).drop(*PLACE_COLUMNS)


def event_uplift(history: DataFrame, stores: DataFrame, events: DataFrame) -> DataFrame:
    """Compare event-day sales with non-event sales one week earlier, per family and scope."""
    event_days = materialize(_distinct_event_days(events))
    pairs = (
        deduplicate_series_days(history)
        .withColumn("base_sales", lagged_sales(DAYS_PER_WEEK))
        .dropna(subset=["sales", "base_sales"])
        .join(event_days, "date", "left_semi")
        .withColumn("base_date", F.date_sub("date", DAYS_PER_WEEK))
    )
    pairs = _with_scope(_with_places(pairs, stores), event_days, "date", "scope")
    pairs = _with_scope(pairs, event_days, "base_date", "base_scope")
    return (
        pairs.filter(F.col("scope").isNotNull() & F.col("base_scope").isNull())
        .groupBy("family", "scope")
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum("sales").alias("event_sales"),
            F.sum("base_sales").alias("base_sales"),
        )
        .withColumn("sales_ratio", divide_if_positive("event_sales", "base_sales"))
    )
