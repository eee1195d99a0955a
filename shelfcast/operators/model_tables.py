"""Feature tables for model training.

The boosting table has 24 numeric features and uses all four lookup tables. The baseline table has
13 features from the sales and stores only, all of which can also be computed for future dates.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_fields, weekend_flag
from shelfcast.functions.values import as_flag
from shelfcast.operators import enrich
from shelfcast.operators.days import date_span
from shelfcast.operators.labels import encode_labels, fit_label_encoding
from shelfcast.operators.lags import MONTHLY_LAGS, WEEKLY_LAGS
from shelfcast.operators.reshape import columns_of_type
from shelfcast.operators.skew import Crowding, Transform, broadcast_if_small
from shelfcast.operators.splits import with_time_split
from shelfcast.panel import ROW_ORDER, SERIES_KEY, SERIES_DAY_KEY
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import SalesInputs

BOOSTING_COLUMNS = (
    *enrich.ENRICHED_COLUMNS,
    *("year", "month", "day", "dayofweek", "weekofyear", "is_weekend"),
    *MONTHLY_LAGS.names,
)
BOOSTING_FEATURES = tuple(
    name for name in BOOSTING_COLUMNS if name not in (*ROW_ORDER, "sales")
)

BASELINE_NUMBERS = ("onpromotion", *WEEKLY_LAGS.names, "is_weekend", "time_idx")
BASELINE_CATEGORIES = (*SERIES_KEY, *enrich.STORE_COLUMNS, "dow", "month")
# Categorical features grouped by dimension: store, product and date.
BASELINE_DIMENSIONS = (
    ("store_nbr", *enrich.STORE_COLUMNS),
    ("family",),
    ("dow", "month"),
)

PANEL_ORDER = (*SERIES_KEY, *ROW_ORDER)

# Maps each reason for dropping a row from the boosting table to its required non-null columns.
# String columns are omitted because nulls get their own label code.
_REQUIRED = {
    "sales": ("sales",),
    "onpromotion": ("onpromotion",),
    "oil": ("dcoilwtico",),
    "cluster": ("cluster",),
    "transactions": ("transactions",),
    "lags": MONTHLY_LAGS.names,
}
_REQUIRED_COLUMNS = tuple(name for names in _REQUIRED.values() for name in names)

_ALL_JOIN_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def _all_not_null(col_names: tuple[str, ...]) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names))


def feature_columns(df: DataFrame) -> list[str]:
    """Return the feature column names of a boosting table."""
    return [
        name
        for name in df.columns
        if name not in (*ROW_ORDER, "sales", "is_validation")
    ]


@dataclass(frozen=True)
class EnrichedSizes:
    """Row counts of the enriched sales: per series, and per date before the event join fan-out."""

    series: DataFrame
    dates: DataFrame

    @classmethod
    def measure(cls, inputs: SalesInputs) -> "EnrichedSizes":
        """Compute both sets of counts in one scan of the history's key columns."""
        is_date = F.grouping("date") == 0
        n_rows = F.when(is_date, F.sum("n_with_receipts")).otherwise(
            F.sum("n_enriched")
        )
        sizes = materialize(
            enrich.with_fan_out(inputs.history.select(*SERIES_DAY_KEY), inputs)
            .groupingSets([list(SERIES_KEY), ["date"]], *SERIES_DAY_KEY)
            .agg(is_date.alias("is_date"), n_rows.alias("n_rows"))
        )
        series = sizes.filter("NOT is_date").select(*SERIES_KEY, "n_rows")
        return cls(series, sizes.filter("is_date").select("date", "n_rows"))

    def crowding(self) -> Crowding:
        """Detect skewed series that are too large for one task after join fan-out."""
        return Crowding.measure(self.series, SERIES_KEY, weight="n_rows")

    def labels(self, inputs: SalesInputs) -> DataFrame:
        """Return the label code and row count of every string value in the enriched sales.

        The standard string columns depend only on the series or only on the date, so no join to
        the sales is needed. Only extra string columns in sales or transactions need another scan.
        """
        tables = [
            enrich.add_store_attributes(self.series, inputs.stores, type_as="type_x"),
            enrich.add_events(self.dates, inputs.events),
        ]
        df = enrich.add_transactions(inputs.history, inputs.transactions).drop(
            *SERIES_KEY
        )
        if columns_of_type(df, "string"):
            with_counts = enrich.add_event_count(df, inputs.events)
            tables.append(
                with_counts.withColumn("n_rows", F.greatest("n_events", F.lit(1)))
            )
        return fit_label_encoding(*tables, weight="n_rows")


def _with_transactions(
    inputs: SalesInputs, sizes: EnrichedSizes, skew: Crowding
) -> tuple[DataFrame, Crowding]:
    """Return the sales joined to transactions, and the skew handling a series window still needs.

    Unless a store is too large for one task, the join and the window share one shuffle by store.
    This enables co-partitioning on a subset of join keys, unless the session explicitly forbids it.
    """
    spark = inputs.history.sparkSession
    join_sides = (inputs.history, inputs.transactions)
    if (
        skew.n_tasks(spark)
        and spark.conf.get(_ALL_JOIN_KEYS_SETTING, "false") == "false"
        and Crowding.measure(sizes.series, ["store_nbr"], weight="n_rows").condition
        is None
    ):
        spark.conf.set(_ALL_JOIN_KEYS_SETTING, "false")
        # The join would reshuffle inputs with fewer partitions than the session's setting.
        n_partitions = max(
            skew.n_tasks(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        copartitioned = [
            side.repartition(n_partitions, "store_nbr") for side in join_sides
        ]
        return enrich.add_transactions(*copartitioned), Crowding(None)
    # Unless the transactions are broadcast, the sales are shuffled to the same partition count.
    transactions = skew.spread(inputs.transactions, ["date", "store_nbr"])
    return enrich.add_transactions(inputs.history, transactions), skew


def _materialize_lookup(side: DataFrame) -> DataFrame:
    """Materialize a lookup table and broadcast it if small, to avoid shuffling the sales."""
    return broadcast_if_small(materialize(side))


def _build_candidates(
    inputs: SalesInputs,
    sizes: EnrichedSizes,
    skew: Crowding,
    encode: Transform = lambda df: df,
) -> DataFrame:
    """Build all enriched rows with their features, without dropping nulls.

    Event and transaction joins can fan out, and the duplicates count toward the lags, so both
    precede the window. Oil and stores are joined afterwards to keep the shuffled rows narrow.
    Stores and the events of all dates are encoded before the join to the sales, and events keep
    their pre-encoding sort order. Sales without an ``id`` column are ordered by their values.
    """
    event_window = Window.partitionBy("date").orderBy(
        *map(F.asc_nulls_last, enrich.EVENT_COLUMNS)
    )
    events = enrich.add_events(sizes.dates.select("date"), inputs.events)
    lookups = [
        events.withColumn("event_rank", F.rank().over(event_window)),
        inputs.stores.withColumnRenamed("type", "type_x"),
    ]
    steps = [partial(_materialize_lookup, encode(lookup)) for lookup in lookups]
    events, stores = run_concurrently(inputs.history.sparkSession, steps)

    df, skew = _with_transactions(inputs, sizes, skew)
    sort_keys = ROW_ORDER if "id" in df.columns else ("date", "sales", "onpromotion")
    extra_cols = [name for name in df.columns if name not in BOOSTING_COLUMNS]
    order_by = [
        F.asc_nulls_last(name) for name in (*sort_keys, "event_rank", *extra_cols)
    ]
    df = MONTHLY_LAGS.add_to(df.join(events, "date", "left"), order_by, skew)
    df = enrich.add_oil_price(encode(df.drop("event_rank")), inputs.oil)
    return with_store_and_calendar(df, stores)


def boosting_candidates(inputs: SalesInputs) -> DataFrame:
    """Return all enriched rows with their features, before label encoding and null filtering."""
    sizes = EnrichedSizes.measure(inputs)
    return _build_candidates(inputs, sizes, sizes.crowding())


def with_store_and_calendar(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the boosting table's store and calendar features to rows already joined to events."""
    df = enrich.add_store_attributes(df, stores, type_as="type_x")
    return df.withColumns(
        {"transferred": as_flag("transferred"), **calendar_fields("date")}
    )


def boosting_rows(inputs: SalesInputs) -> DataFrame:
    """Return the boosting table's rows without label encoding or the time split."""
    valid_df = boosting_candidates(inputs).filter(_all_not_null(_REQUIRED_COLUMNS))
    return valid_df.select(*BOOSTING_COLUMNS)


def boosting_table(
    inputs: SalesInputs, dictionary: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized 24-feature table with its time split, and its label dictionary.

    The dictionary is fitted unless one is given. Extra columns in the sales, stores or
    transactions are appended as features. The history is scanned twice. Calendar fields are
    recomputed on read, which is cheaper than storing them.
    """
    sizes = EnrichedSizes.measure(inputs)
    steps = [
        sizes.crowding,
        lambda: dictionary or materialize(sizes.labels(inputs).drop("n_rows")),
    ]
    skew, label_codes = run_concurrently(inputs.history.sparkSession, steps)
    # A shuffle join on the label would put all sales with the same value in one partition.
    encode = partial(encode_labels, dictionary=broadcast_if_small(label_codes))
    df = _build_candidates(inputs, sizes, skew, encode)
    standard_cols = [name for name in BOOSTING_COLUMNS if name in df.columns]
    extra_cols = [name for name in df.columns if name not in standard_cols]
    required_cols = (*_REQUIRED_COLUMNS, "date", "store_nbr", *extra_cols)
    valid_df = df.select(*standard_cols, *extra_cols).filter(
        _all_not_null(required_cols)
    )
    calendar_cols = calendar_fields("date")
    materialized = materialize(valid_df.drop(*calendar_cols), compact=True)
    return (
        with_time_split(
            materialized.withColumns(calendar_cols).select(valid_df.columns)
        ),
        label_codes,
    )


def dropped_row_audit(inputs: SalesInputs) -> DataFrame:
    """Count rows dropped from the boosting table for nulls, by reason, store and weekend flag."""
    drop_counts = [
        F.count_if(~_all_not_null(names)).alias(f"n_no_{reason}")
        for reason, names in _REQUIRED.items()
    ]
    n_kept = F.count_if(_all_not_null(_REQUIRED_COLUMNS)).alias("n_kept")
    grouped = boosting_candidates(inputs).groupBy("store_nbr", "is_weekend")
    return grouped.agg(F.count("*").alias("n_rows"), *drop_counts, n_kept)


def first_lagged_rows(inputs: SalesInputs, n_rows: int = 20) -> DataFrame:
    """Return the first ``n_rows`` rows of the sorted, enriched panel with their lags.

    Lags only use preceding rows and the joins never drop rows, so only the first ``n_rows``
    sales rows need to be sorted and joined.
    """
    head = materialize(inputs.history.orderBy(*PANEL_ORDER).limit(n_rows))
    transactions = inputs.transactions.join(head, ["date", "store_nbr"], "left_semi")
    enriched = enrich.enrich_sales(
        replace(inputs, history=head, transactions=transactions)
    )
    df = enriched.orderBy(*PANEL_ORDER).limit(n_rows)
    return (
        df.withColumn("position", F.row_number().over(Window.orderBy(*PANEL_ORDER)))
        .withColumns(
            MONTHLY_LAGS.over(Window.partitionBy(*SERIES_KEY).orderBy("position"))
        )
        .select("position", "date", *SERIES_KEY, "sales", *MONTHLY_LAGS.lags)
    )


def baseline_calendar(start_date: Column) -> dict[str, Column]:
    """Return the baseline calendar features; ``time_idx`` is days since ``start_date``."""
    return {
        "dow": F.weekday("date"),
        "month": F.month("date"),
        "is_weekend": weekend_flag("date"),
        "time_idx": F.datediff("date", start_date),
    }


def get_baseline_rows(history: DataFrame) -> DataFrame:
    """Add both weekly lag features and drop rows with null sales, promotion count or features.

    Partitions by store unless a store is too large for one task. Rows reported together then
    stay colocated and compress equally well regardless of the partition count.
    """
    required_cols = ("sales", "onpromotion", *WEEKLY_LAGS.names)
    store_skew = Crowding.measure(history, ["store_nbr"])
    series_skew = None
    if store_skew.condition is None:
        history = store_skew.spread(history, ["store_nbr"])
        series_skew = Crowding(None)
    return WEEKLY_LAGS.add_to(history, crowding=series_skew).filter(
        _all_not_null(required_cols)
    )


def build_baseline_table(
    history: DataFrame, stores: DataFrame | None = None, with_id: bool = True
) -> DataFrame:
    """Build the 13-feature table, omitting the four store features if ``stores`` is None.

    The lags are materialized; the other features are cheap to recompute on read. The ``id``
    column compresses poorly, so jobs that do not identify individual rows can omit it.
    """
    drop_cols = () if with_id else ("id",)
    steps = [
        lambda: with_time_split(
            materialize(get_baseline_rows(history).drop(*drop_cols), compact=True)
        ),
        lambda: date_span(history),
    ]
    df, (start_date, _) = run_concurrently(history.sparkSession, steps)
    df = df.withColumns(baseline_calendar(start_date))
    if stores is not None:
        df = enrich.add_store_attributes(df, broadcast_if_small(stores))
    output_cols = (
        "id",
        "date",
        *BASELINE_CATEGORIES,
        *BASELINE_NUMBERS,
        "sales",
        "is_validation",
    )
    return df.select([name for name in output_cols if name in df.columns])
