"""Intermittent demand forecasts based on Teunter, Syntetos and Babai (2011).

Lag features of slow-moving products are mostly zero, so this method uses two exponentially
weighted means instead: the daily demand probability and the non-zero demand size. The probability
decays on days without demand, so forecasts for obsolete products tend to zero. Both are computed
as weighted sums, which need no initial values or recurrence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.days import last_date, deduplicate_series_days
from shelfcast.panel import SERIES_KEY


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def forecast_intermittent(history: DataFrame, rate: float = 0.1) -> DataFrame:
    """Forecast each series as the product of its daily ``sale_probability`` and ``sale_size``.

    Each observed day (or each sale, for the size) decays all earlier weights by ``1 - rate``.
    Missing days and null sales are treated as unobserved rather than zero.
    """
    positive_sales = F.when(F.col("sales") > 0, F.col("sales"))
    running_window = Window.partitionBy(*SERIES_KEY).orderBy("epoch_day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def decay_weight(col: Column) -> Column:
        return F.pow(
            1 - rate, F.count(col).over(full_window) - F.count(col).over(running_window)
        )

    weighted_sales = deduplicate_series_days(history).withColumns(
        {
            "day_weight": decay_weight(F.col("sales")),
            "sale_weight": decay_weight(positive_sales),
        }
    )
    probability = _weighted_mean(
        (F.col("sales") > 0).cast("double"), F.col("day_weight")
    )
    series_stats = weighted_sales.groupBy(*SERIES_KEY).agg(
        F.max(F.when(positive_sales.isNotNull(), F.col("date"))).alias("last_sale"),
        probability.alias("sale_probability"),
        _weighted_mean(positive_sales, F.col("sale_weight")).alias("sale_size"),
    )
    return series_stats.select(
        *SERIES_KEY,
        F.datediff(last_date(history), "last_sale").alias("days_since_sale"),
        "sale_probability",
        "sale_size",
        F.zeroifnull(F.col("sale_probability") * F.col("sale_size")).alias(
            "daily_forecast"
        ),
    )
