"""Demand driver analysis: promotions, prices, store traffic, seasonality and autocorrelation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_fields, month_start
from shelfcast.functions.metrics import pearson, is_non_constant
from shelfcast.functions.values import as_label, divide_if_positive, sum_or_zero
from shelfcast.operators import enrich
from shelfcast.operators.days import deduplicate_series_days, lagged_sales
from shelfcast.operators.reshape import unpivot
from shelfcast.panel import SERIES_KEY

# Classification thresholds from Syntetos, Boylan and Croston (2005), compared at six decimals.
_ADI_THRESHOLD = 1.32
_CV_SQUARED_THRESHOLD = 0.49
_CLASS_DECIMALS = 6


def promotion_effect(history_df: DataFrame) -> DataFrame:
    """Compute per-series mean sales on and off promotion, and the slope per promoted item."""
    is_promoted = F.col("onpromotion") > 0
    promoted_mean = F.avg(F.when(is_promoted, F.col("sales")))
    baseline_mean = F.avg(F.when(~is_promoted, F.col("sales")))
    slope = F.when(is_non_constant("onpromotion"), F.regr_slope("sales", "onpromotion"))
    return (
        history_df.dropna(subset=["sales", "onpromotion"])
        .groupBy(*SERIES_KEY)
        .agg(
            F.count_if(is_promoted).alias("n_promoted"),
            F.count_if(~is_promoted).alias("n_plain"),
            promoted_mean.alias("promoted_mean"),
            baseline_mean.alias("plain_mean"),
            divide_if_positive(promoted_mean, baseline_mean).alias("sales_ratio"),
            slope.alias("sales_per_item"),
        )
    )


def _correlations(
    df: DataFrame, covariates: Mapping[str | int, str], label_col: str
) -> DataFrame:
    """Correlate each series' sales with several columns in one aggregation."""
    wide_df = df.groupBy(*SERIES_KEY).agg(
        *[pearson("sales", column).alias(column) for column in covariates.values()]
    )
    values = {label: F.col(column) for label, column in covariates.items()}
    return unpivot(wide_df, SERIES_KEY, values, label_col, "result").select(
        *SERIES_KEY, label_col, "result.*"
    )


def exogenous_correlations(
    history_df: DataFrame, oil_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Correlate each series' sales with its promotions, the oil price and store transactions."""
    # The join spreads a series over all tasks; rebalance so each need not shuffle its partial sums.
    df = enrich.add_transactions(history_df, transactions_df.distinct()).hint(
        "rebalance", *SERIES_KEY
    )
    df = enrich.add_oil_price(df, oil_df)
    exogenous_cols = ("onpromotion", "dcoilwtico", "transactions")
    return _correlations(df, {name: name for name in exogenous_cols}, "driver")


def autocorrelations(
    history_df: DataFrame, lag_days: Sequence[int] = (1, 7, 14, 365)
) -> DataFrame:
    """Compute each series' sales autocorrelation at the given calendar-day lags."""
    names = {days: f"lag_{days}d" for days in lag_days}
    lags = {name: lagged_sales(days) for days, name in names.items()}
    return _correlations(
        deduplicate_series_days(history_df).withColumns(lags), names, "lag_days"
    )


def classify_demand_patterns(history_df: DataFrame) -> DataFrame:
    """Classify series by average demand interval (ADI) and squared coefficient of variation."""
    demand = F.when(F.col("sales") > 0, F.col("sales"))
    stats_df = (
        deduplicate_series_days(history_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("sales").alias("n_days"),
            F.count(demand).alias("n_selling_days"),
            F.try_divide(F.count("sales"), F.count(demand)).alias("demand_interval"),
            F.try_divide(F.var_pop(demand), F.pow(F.avg(demand), 2)).alias(
                "squared_variation"
            ),
        )
    )
    is_intermittent = F.round("demand_interval", _CLASS_DECIMALS) >= _ADI_THRESHOLD
    is_erratic = F.round("squared_variation", _CLASS_DECIMALS) >= _CV_SQUARED_THRESHOLD
    pattern = (
        F.when(F.col("n_selling_days") == 0, "no_sales")
        .when(is_intermittent & is_erratic, "lumpy")
        .when(is_intermittent, "intermittent")
        .when(is_erratic, "erratic")
        .otherwise("smooth")
    )
    return stats_df.withColumn("pattern", pattern)


def calendar_indices(
    history_df: DataFrame,
    fields: Sequence[str] = ("dayofweek", "day", "weekofyear", "month"),
) -> DataFrame:
    """Compute seasonal indices: a family's mean sales per calendar value over its overall mean."""
    daily_df = (
        history_df.dropna(subset="sales")
        .groupBy("family", "date")
        .agg(F.count("*").alias("n_rows"), F.sum("sales").alias("total"))
    )
    calendar = calendar_fields("date")
    values = {field: calendar[field] for field in fields}
    totals_df = (
        unpivot(
            daily_df,
            ["family", "n_rows", "total"],
            values,
            "calendar_field",
            "field_value",
        )
        .groupBy("family", "calendar_field", "field_value")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"))
    )
    window = Window.partitionBy("family", "calendar_field")
    overall_mean = F.sum("total").over(window) / F.sum("n_rows").over(window)
    return (
        totals_df.withColumn("mean_sales", F.col("total") / F.col("n_rows"))
        .withColumn("seasonal_index", divide_if_positive("mean_sales", overall_mean))
        .drop("total")
    )


def monthly_rollup(history_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Roll up monthly sales by chain, state, city and store, alongside prior-year sales.

    Sales are pre-aggregated by store and month before the store join and the rollup.
    """
    monthly_df = history_df.groupBy(
        "store_nbr", month_start("date").alias("month_start")
    ).agg(sum_or_zero("sales").alias("sales"))
    enriched_df = enrich.add_store_attributes(monthly_df, stores_df).withColumns(
        {name: as_label(name) for name in ("state", "city")}
    )
    hierarchy = ["state", "city", "store_nbr"]
    levels = ["chain", "state", "city", "store"]
    grouping_sets = [
        ["month_start", *hierarchy[:depth]] for depth in range(len(levels))
    ]
    totals_df = enriched_df.groupingSets(grouping_sets, *hierarchy, "month_start").agg(
        F.count("*").alias("n_stores"), F.sum("sales").alias("total_sales")
    )
    depth = sum(F.col(name).isNotNull().cast("int") for name in hierarchy)
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy(hierarchy).orderBy(month_index).rangeBetween(-12, -12)
    )
    return totals_df.select(
        F.lit(levels)[depth].alias("level"),
        *totals_df.columns,
        F.max("total_sales").over(prior_year_window).alias("prior_year_sales"),
    )
