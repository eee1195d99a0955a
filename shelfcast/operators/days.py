"""Deduplication and resampling of raw sales to one row per series and day.

After these steps a series has at most one row per calendar day, regardless of duplicates in the
input, so per-series windows and arrays are bounded by the length of the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.operators.skew import Crowding
from shelfcast.panel import SERIES_KEY, SERIES_DAY_KEY


def first_date(df: DataFrame) -> Column:
    """Return the earliest date as a scalar subquery."""
    return df.agg(F.min("date")).scalar()


def last_date(df: DataFrame) -> Column:
    """Return the latest date as a scalar subquery."""
    return df.agg(F.max("date")).scalar()


def date_span(df: DataFrame) -> tuple[Column, Column]:
    """Return the earliest and latest dates as literals, for plans that run more than once."""
    min_date, max_date = df.agg(F.min("date"), F.max("date")).first()
    return F.lit(min_date).cast("date"), F.lit(max_date).cast("date")


def in_last_days(df: DataFrame, n_days: int) -> Column:
    """Return whether ``date`` is within the ``n_days`` days ending on the latest date in ``df``.

    The bound is a literal, so predicate pushdown can skip older files and row groups.
    """
    _, max_date = date_span(df)
    return F.col("date") > F.date_sub(max_date, n_days)


def trailing_days_window(max_lag: int, min_lag: int) -> WindowSpec:
    """Return a per-series window from ``max_lag`` to ``min_lag`` days before the current row.

    Applies to the output of :func:`deduplicate_series_days`.
    """
    return (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("epoch_day")
        .rangeBetween(-max_lag, -min_lag)
    )


def lagged_sales(n_days: int) -> Column:
    """Return sales lagged by exactly ``n_days`` calendar days.

    Applies to the output of :func:`deduplicate_series_days`.
    """
    return F.max("sales").over(trailing_days_window(n_days, n_days))


def trailing_sales_count(n_days: int) -> Column:
    """Count the non-null sales values in the preceding ``n_days`` days.

    Applies to the output of :func:`deduplicate_series_days`.
    """
    # Spark updates an expanding frame incrementally, but rescans a sliding frame for every row.
    unbounded = -Window.unboundedPreceding
    count = F.count("sales")
    return count.over(trailing_days_window(unbounded, 1)) - count.over(
        trailing_days_window(unbounded, n_days + 1)
    )


def trailing_sales_mean(n_days: int) -> Column:
    """Return mean sales over the preceding ``n_days`` days.

    Applies to the output of :func:`deduplicate_series_days`.
    """
    return F.try_divide(
        F.sum("sales").over(trailing_days_window(n_days, 1)),
        trailing_sales_count(n_days),
    )


def aggregate_latest_values(df: DataFrame, *cols: str) -> DataFrame:
    """Return ``cols`` from the highest-id row per series and date, using only an aggregation."""
    return df.groupBy(*SERIES_DAY_KEY).agg(
        *[F.max_by(name, "id").alias(name) for name in cols]
    )


def deduplicate_skewed_series(
    history_df: DataFrame, skew: Crowding | None = None
) -> DataFrame:
    """Keep the latest row per date in series too large for one task; leave the rest unchanged."""
    value_cols = [name for name in history_df.columns if name not in SERIES_DAY_KEY]
    return (skew or Crowding.measure(history_df, SERIES_KEY)).apply(
        history_df,
        ordinary=lambda df: df,
        crowded=lambda df: aggregate_latest_values(df, *value_cols),
    )


def deduplicate_series_days(
    history_df: DataFrame, in_ranges: bool = False
) -> DataFrame:
    """Keep the row with the highest id for each series and date.

    Adds ``epoch_day`` and ``next_date``, the next date present in the series. The result is already
    partitioned and sorted for :func:`trailing_days_window`, so those windows need no extra shuffle.
    With ``in_ranges``, the result is range-partitioned by series key.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("epoch_day", "id")
    skew = Crowding.measure(history_df, SERIES_KEY)
    spark = history_df.sparkSession
    df = deduplicate_skewed_series(history_df, skew)
    if in_ranges:
        n_partitions = skew.n_tasks(spark) or spark.sparkContext.defaultParallelism
        df = df.repartitionByRange(n_partitions, *SERIES_KEY)
    else:
        df = skew.spread(df, SERIES_KEY)
    return (
        df.withColumn("epoch_day", F.unix_date("date"))
        .withColumn("next_date", F.lead("date").over(window))
        .filter(~F.col("next_date").eqNullSafe(F.col("date")))
    )


def resample_daily(history_df: DataFrame) -> DataFrame:
    """Resample each series to one ``sales`` value per day from its first to its last date.

    Null sales and missing days are filled with 0; ``is_inserted`` flags the missing days.
    """
    return _fill_date_gaps(deduplicate_series_days(history_df), SERIES_KEY)


def resample_daily_totals(
    history_df: DataFrame, keys: Sequence[str] = (), end_date: Column | None = None
) -> DataFrame:
    """Sum all sales rows by ``keys`` and date, filling gaps as in :func:`resample_daily`.

    Without keys, returns the chain-wide total. ``end_date`` extends every series to that date.
    """
    next_date = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    df = history_df.groupBy(*keys, "date").agg(F.sum("sales").alias("sales"))
    df = df.withColumn("next_date", next_date)
    if end_date is not None:
        df = df.withColumn(
            "next_date", F.coalesce("next_date", F.date_add(end_date, 1))
        )
    return _fill_date_gaps(df, keys)


def _fill_date_gaps(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    gap_days = F.coalesce(F.datediff("next_date", "date") - 1, F.lit(0))
    is_inserted = F.col("offset") > 0
    return daily_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), gap_days))
    ).select(
        *keys,
        F.date_add("date", "offset").alias("date"),
        F.coalesce(F.when(~is_inserted, F.col("sales")), F.lit(0.0)).alias("sales"),
        is_inserted.alias("is_inserted"),
    )


def collect_sales_arrays(
    daily_df: DataFrame, keys: Sequence[str], min_days: int = 1
) -> DataFrame:
    """Return ``last_date`` and a ``sales`` array per resampled series of at least ``min_days``."""
    sorted_by_date = F.sort_array(F.collect_list(F.struct("date", "sales")))
    return (
        daily_df.groupBy(*keys)
        .agg(F.max("date").alias("last_date"), sorted_by_date["sales"].alias("sales"))
        .filter(F.size("sales") >= min_days)
    )


def with_future_dates(
    df: DataFrame, horizon: int, end_date: Column | None = None
) -> DataFrame:
    """Generate one row per ``step`` from 1 to ``horizon``, with its ``date`` after ``last_date``.

    If ``end_date`` is set, steps run to that date instead. It must be after every ``last_date``.
    """
    if horizon < 1:
        raise ValueError("The horizon must be at least one day.")
    n_steps = F.lit(horizon) if end_date is None else F.datediff(end_date, "last_date")
    steps_df = df.withColumn("step", F.explode(F.sequence(F.lit(1), n_steps)))
    return steps_df.withColumn("date", F.date_add("last_date", "step"))


def build_asof_lookup(
    reference_df: DataFrame, keys: Sequence[str], span: DataFrame
) -> DataFrame:
    """Build a lookup table that turns an as-of join into an equi-join on keys and ``date``.

    ``reference_df`` must be unique by keys and date. For each key and each day in the date range
    of ``span``, the result has the nearest reference date on or before it (``previous_date``) and
    on or after it (``next_date``). Its size scales with the date range, not the sales row count.
    """
    window = Window.partitionBy(*keys).orderBy("mark")
    adjacent_df = reference_df.select(*keys, F.col("date").alias("mark")).withColumns(
        {"before": F.lag("mark").over(window), "after": F.lead("mark").over(window)}
    )
    ref_date, day = F.col("mark"), F.col("date")
    # Each reference date covers the days until the next one; the first also covers earlier days.
    intervals_df = adjacent_df.withColumns(
        {
            "start": F.greatest(
                F.when(F.col("before").isNotNull(), ref_date), first_date(span)
            ),
            "end": F.least(F.date_sub("after", 1), last_date(span)),
        }
    ).filter(F.col("start") <= F.col("end"))
    return intervals_df.withColumn(
        "date", F.explode(F.sequence("start", "end"))
    ).select(
        *keys,
        "date",
        F.when(day >= ref_date, ref_date).alias("previous_date"),
        F.when(day <= ref_date, ref_date).otherwise(F.col("after")).alias("next_date"),
    )
