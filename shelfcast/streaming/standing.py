"""Tables derived from the latest report per key, so corrections are never double-counted.

Each micro-batch is upserted into a ledger of latest reports, and only the affected groups are
recomputed from that ledger.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import sum_or_zero
from shelfcast.operators.days import deduplicate_series_days
from shelfcast.operators.horizon import latest_values
from shelfcast.operators.lags import MONTHLY_LAGS
from shelfcast.operators.updates import record_reports
from shelfcast.panel import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.sources.keyed_table import REMOVED
from shelfcast.sources.outputs import Output
from shelfcast.streaming.sinks import RunningStream, Sink

_STORE_DAY_KEY = ["date", "store_nbr"]

# Recent days get their own partition, which covers the lookback even if half are withdrawn.
_RECENT_DAYS = 2 * MONTHLY_LAGS.lookback


def _aggregate_store_day_totals(reports: DataFrame) -> DataFrame:
    is_active = ~F.col("withdrawn")
    totals = [
        sum_or_zero(F.when(is_active, F.col(name))).alias(f"total_{name}")
        for name in ("sales", "onpromotion")
    ]
    return reports.groupBy(_STORE_DAY_KEY).agg(
        F.count_if(is_active).alias("n_families"), *totals
    )


def maintain_daily_totals(reports: DataFrame, sink: Sink) -> RunningStream:
    """Maintain daily totals per store, deleting store-days whose reports are all withdrawn."""
    ledger = sink.keyed_table(
        reports.sparkSession, [*_STORE_DAY_KEY, "family"], "ledger"
    )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        totals = _aggregate_store_day_totals(
            record_reports(ledger, batch_df, _STORE_DAY_KEY)
        )
        return totals.withColumn(REMOVED, F.col("n_families") == 0)

    return sink.maintain(
        reports,
        _STORE_DAY_KEY,
        _aggregate_store_day_totals(reports).schema,
        compute_changes,
    )


def _compute_next_row_features(daily_df: DataFrame) -> DataFrame:
    latest_df = latest_values(daily_df, MONTHLY_LAGS.lookback, order=("date",))
    return latest_df.withColumns(MONTHLY_LAGS.after(F.col("values"))).drop("values")


def _get_history_snapshot(history: DataFrame, sink: Sink) -> DataFrame:
    """Return a snapshot of the daily history, writing it on the first run.

    ``age`` ranks the days within each series, starting at 1 for the most recent.
    """
    output = Output(history.sparkSession, f"{sink.folder}/history")
    if not output.exists():
        window = Window.partitionBy(*SERIES_KEY).orderBy("epoch_day")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        age = F.count("*").over(full_window) - F.row_number().over(window) + 1
        # Each file covers a narrow store range, so lookups of a few stores skip the other files.
        daily_df = deduplicate_series_days(history, in_ranges=True)
        daily_df = daily_df.select(*SERIES_DAY_KEY, "sales", age.alias("age"))
        daily_df = daily_df.withColumn(
            "tier", F.when(F.col("age") <= _RECENT_DAYS, 0).otherwise(1)
        )
        with output.publish() as folder:
            daily_df.write.partitionBy("tier").parquet(f"{folder}/days")
    schema = (
        history.select(*SERIES_DAY_KEY, "sales")
        .schema.add("age", "long")
        .add("tier", "integer")
    )
    return output.spark.read.schema(schema).parquet(f"{output.current()}/days")


def _get_lookback_days(snapshot: DataFrame, series: DataFrame) -> DataFrame:
    """Return the history rows within each series' lookback, extended by its ``n_withdrawn``.

    The older partition is scanned only for series whose lookback exceeds ``_RECENT_DAYS``, and
    only between their minimum and maximum store numbers.
    """
    lookback = MONTHLY_LAGS.lookback + F.col("n_withdrawn")
    long_lookback_series = series.filter(lookback > _RECENT_DAYS)
    min_store, max_store = long_lookback_series.agg(
        F.min("store_nbr"), F.max("store_nbr")
    ).first()
    daily_df = snapshot.filter("tier = 0")
    if min_store is not None:
        older_df = snapshot.filter("tier = 1").filter(
            F.col("store_nbr").between(min_store, max_store)
        )
        daily_df = daily_df.union(older_df)
    return (
        daily_df.join(series, list(SERIES_KEY))
        .filter(F.col("age") <= lookback)
        .select(*SERIES_DAY_KEY, "sales")
    )


def maintain_series_features(
    reports: DataFrame, history: DataFrame, sink: Sink
) -> RunningStream:
    """Maintain lags and rolling means for each series' next row, initialized from the history.

    Each withdrawal extends the lookback by one row, so a micro-batch reads each series only as
    far back as its lags and withdrawals require.
    """
    spark = history.sparkSession
    snapshot = _get_history_snapshot(history, sink)
    series_key = list(SERIES_KEY)
    ledger = sink.keyed_table(spark, SERIES_DAY_KEY, "ledger")
    table = sink.keyed_table(spark, SERIES_KEY)

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        latest_df = record_reports(ledger, batch_df, series_key)
        affected_series = latest_df.groupBy(series_key).agg(
            F.count_if("withdrawn").alias("n_withdrawn")
        )
        daily_df = (
            _get_lookback_days(snapshot, affected_series)
            .join(latest_df, list(SERIES_DAY_KEY), "left_anti")
            .unionByName(
                latest_df.filter(~F.col("withdrawn")).select(*SERIES_DAY_KEY, "sales")
            )
        )
        features = affected_series.select(series_key).join(
            _compute_next_row_features(daily_df), series_key, "left"
        )
        return features.withColumn(REMOVED, F.col("last_date").isNull())

    initial_df = _compute_next_row_features(
        snapshot.filter("tier = 0").select(*SERIES_DAY_KEY, "sales")
    )
    if not table.exists():
        table.replace(initial_df)
    return sink.maintain(reports, SERIES_KEY, initial_df.schema, compute_changes)
