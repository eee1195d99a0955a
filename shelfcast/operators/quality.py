"""Data quality checks for gaps, duplicates, store closures and outliers that distort training."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.calendar import month_start
from shelfcast.functions.metrics import is_non_constant
from shelfcast.functions.values import normalize_name, sum_or_zero
from shelfcast.operators.days import deduplicate_series_days, trailing_sales_mean
from shelfcast.operators.ordering import with_trailing_window_columns
from shelfcast.operators.skew import Crowding
from shelfcast.panel import ROW_ID_COLUMNS, ROW_ORDER, SERIES_KEY, SERIES_DAY_KEY
from shelfcast.sources.scratch import materialize

_SCORE_DECIMALS = 6


def _with_min_later_id_and_date(history: DataFrame) -> DataFrame:
    """Add the minimum id and date over all later-dated rows in the same series."""
    date_desc_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("epoch_day"))
    later_window = date_desc_window.rangeBetween(Window.unboundedPreceding, -1)

    def compute_per_row(df: DataFrame) -> DataFrame:
        min_cols = [
            F.min(name).over(later_window).alias(f"later_{name}") for name in ROW_ORDER
        ]
        return df.withColumn("epoch_day", F.unix_date("date")).select(
            *df.columns, *min_cols
        )

    def compute_per_day(df: DataFrame) -> DataFrame:
        daily = compute_per_row(
            df.groupBy(*SERIES_DAY_KEY).agg(F.min("id").alias("id"))
        ).drop("id")
        return df.join(materialize(daily), list(SERIES_DAY_KEY))

    return Crowding.measure(history, SERIES_KEY).apply(
        history, compute_per_row, compute_per_day
    )


def audit_series(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Count duplicate dates, missing days, late rows and null or negative sales per series.

    A row is late if a row with a later date arrived before it, i.e. has a lower id.
    """
    row_checks = {
        "n_late_rows": F.col("later_id") < F.col("id"),
        "n_null_sales": F.col("sales").isNull(),
        "n_negative_sales": F.col("sales") < 0,
    }
    daily_stats = (
        _with_min_later_id_and_date(history)
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            is_non_constant("sales").alias("conflicting"),
            F.zeroifnull(F.min(F.datediff("later_date", "date")) - 1).alias("gap"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in row_checks.items()
            ],
        )
    )
    series_stats = daily_stats.groupBy(*SERIES_KEY).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("n_rows").alias("n_rows"),
        F.count_if(F.col("n_rows") > 1).alias("n_repeated_dates"),
        F.count_if("conflicting").alias("n_conflicting_dates"),
        F.sum("gap").alias("n_missing_days"),
        F.max("gap").alias("longest_gap"),
        *[F.sum(name).alias(name) for name in row_checks],
    )
    known_stores = stores.select("store_nbr", F.lit(True).alias("store_known"))
    return series_stats.join(known_stores, "store_nbr", "left").fillna(
        False, "store_known"
    )


def find_outliers(
    history: DataFrame, window_size: int = 30, threshold: float = 4.0
) -> DataFrame:
    """Return sales whose absolute rolling z-score exceeds ``threshold``.

    The window covers the previous ``window_size`` non-null sales. The standard deviation is
    floored at 1 so that the first unit sold in a slow-moving series is not flagged.
    """

    def build_trailing_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-window_size, -1)
        return {
            "has_history": F.lag("sales", window_size).over(window).isNotNull(),
            "trailing_mean": F.sum("sales").over(frame) / window_size,
            "trailing_deviation": F.stddev_pop("sales").over(frame),
        }

    observed = history.dropna(subset="sales").select(*ROW_ID_COLUMNS, "sales")
    floored_stddev = F.greatest("trailing_deviation", F.lit(1.0))
    abs_score = F.abs("score")
    # Rounding is expensive, so the unrounded comparison filters out nearly all rows first.
    is_outlier = (abs_score > threshold) & (
        F.round(abs_score, _SCORE_DECIMALS) > threshold
    )
    return (
        with_trailing_window_columns(
            observed, SERIES_KEY, ROW_ORDER, window_size, build_trailing_stats
        )
        .withColumn("score", (F.col("sales") - F.col("trailing_mean")) / floored_stddev)
        .filter(F.col("has_history") & is_outlier)
        .drop("has_history")
    )


def find_zero_sales_runs(
    history: DataFrame, min_days: int = 7, prior_days: int = 30
) -> DataFrame:
    """Return runs of consecutive zero-sales days, with the trailing mean before each run."""
    is_zero = F.col("sales") == 0
    # Gaps and islands: the date minus the running count of zeros is constant within a run.
    zero_count = F.count_if(is_zero).over(
        Window.partitionBy(*SERIES_KEY).orderBy("epoch_day")
    )
    daily_sales = deduplicate_series_days(history).withColumns(
        {
            "run": F.col("epoch_day") - zero_count,
            "prior_mean": trailing_sales_mean(prior_days),
        }
    )
    return (
        daily_sales.filter(is_zero)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.min_by("prior_mean", "date").alias("prior_mean"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("run")
    )


def find_days_without_sales(history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return store-days without sales: 'unreported' if they have transactions, else 'closed'."""
    reported_days = history.groupBy("store_nbr", "date").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("sales") > 0).alias("n_selling")
    )
    next_report_date = F.lead("date").over(
        Window.partitionBy("store_nbr").orderBy("date")
    )
    is_reported = F.col("day") == F.col("date")
    no_sales = (
        reported_days.withColumn(
            "until", F.coalesce(F.date_sub(next_report_date, 1), "date")
        )
        .withColumn("day", F.explode(F.sequence("date", "until")))
        .filter(~is_reported | (F.col("n_selling") == 0))
        .select(
            "store_nbr",
            F.col("day").alias("date"),
            F.when(is_reported, F.col("n_rows")).otherwise(0).alias("n_rows"),
        )
    )
    open_days = (
        transactions.filter(F.col("transactions") > 0)
        .select("store_nbr", "date", F.lit("unreported").alias("status"))
        .distinct()
    )
    days = materialize(
        no_sales.join(open_days, ["store_nbr", "date"], "left").fillna(
            "closed", "status"
        )
    )
    status_counts = days.groupBy("date", "status").agg(
        F.count("*").alias("n_stores_same_status")
    )
    return days.join(status_counts, ["date", "status"]).select(
        *days.columns, "n_stores_same_status"
    )


def reconcile_with_transactions(
    history: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return matched and unmatched day counts and sales per transaction by store and month."""
    daily_totals = (
        history.unionByName(transactions, allowMissingColumns=True)
        .groupBy("store_nbr", "date")
        .agg(
            F.sum("sales").alias("sales"),
            F.max("transactions").alias("transactions"),
            (F.count_if(F.col("sales") > 0) > 0).alias("sold"),
            (F.count_if(F.col("transactions") > 0) > 0).alias("rang"),
        )
    )
    has_sales = F.col("sold")
    has_transactions = F.col("rang")
    conditions = {
        "matched": has_sales & has_transactions,
        "sales_only": has_sales & ~has_transactions,
        "transactions_only": ~has_sales & has_transactions,
    }
    monthly_totals = daily_totals.groupBy(
        "store_nbr", month_start("date").alias("month_start")
    ).agg(
        *[
            F.count_if(cond).cast("int").alias(f"n_{name}_days")
            for name, cond in conditions.items()
        ],
        *[
            sum_or_zero(F.when(has_sales & has_transactions, F.col(name))).alias(
                f"matched_{name}"
            )
            for name in ("sales", "transactions")
        ],
    )
    sales_per_transaction = F.try_divide("matched_sales", "matched_transactions")
    return monthly_totals.withColumn("sales_per_transaction", sales_per_transaction)


def find_family_name_variants(history: DataFrame) -> DataFrame:
    """Return family names that differ from a more common one only by case or surrounding spaces."""
    family_stats = history.groupBy("family").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("store_nbr").alias("n_stores"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    name_window = Window.partitionBy(normalize_name("family")).orderBy(
        F.desc("n_rows"), "family"
    )
    canonical_name = F.first("family").over(name_window).alias("usual_spelling")
    spellings = family_stats.select("family", canonical_name, *family_stats.columns[1:])
    return spellings.filter(F.col("family") != F.col("usual_spelling"))
