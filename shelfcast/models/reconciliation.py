"""Hierarchical reconciliation of series, store and chain forecasts (Hyndman et al. 2011).

The reconciled forecasts minimise the sum of squared adjustments, each divided by one plus its base
forecast. No solver is needed: a bottom-up pass pools each node's forecast with the sum of its
children, and a top-down pass allocates each parent's adjustment in proportion to child variance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import clip_at_zero
from shelfcast.panel import SERIES_KEY
from shelfcast.sources.scratch import materialize


def _select_base_forecasts(forecasts: DataFrame, keys: list[str]) -> DataFrame:
    return forecasts.select(*keys, clip_at_zero("forecast").alias("base_forecast"))


def _pool_estimates(
    children: DataFrame, forecasts: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute each parent's ``estimate`` and ``variance`` from its children and any base forecast."""
    total = F.col("parts_estimate")
    variance = F.col("parts_variance")
    base = F.col("base_forecast")
    base_weight = F.zeroifnull(variance / (variance + 1 + base))
    estimate = total + base_weight * F.zeroifnull(base - total)
    return materialize(
        children.groupBy(keys)
        .agg(
            F.sum("estimate").alias("parts_estimate"),
            F.sum("variance").alias("parts_variance"),
        )
        .join(_select_base_forecasts(forecasts, keys), keys, "left")
        .withColumns({"estimate": estimate, "variance": (1 - base_weight) * variance})
    )


def _disaggregate(
    children: DataFrame, parents: DataFrame, keys: list[str]
) -> DataFrame:
    rate = (F.col("reconciled_forecast") - F.col("parts_estimate")) / F.col(
        "parts_variance"
    )
    reconciled = F.col("estimate") + F.col("variance") * F.col("rate")
    rates = parents.select(*keys, rate.alias("rate"))
    return (
        children.join(rates, keys)
        .withColumn("reconciled_forecast", reconciled)
        .drop("rate")
    )


def reconcile(series: DataFrame, stores: DataFrame, chain: DataFrame) -> DataFrame:
    """Reconcile the daily series, store and chain ``forecast`` values into one coherent table.

    ``series`` defines the hierarchy for each date, and every series needs a forecast. A store or
    chain without one uses the sum of its children. Inputs are clipped at 0, but the output is not.
    """
    store_day_keys = ["date", "store_nbr"]
    base = F.col("base_forecast")
    series = _select_base_forecasts(series, ["date", *SERIES_KEY]).withColumns(
        {"estimate": base, "variance": 1 + base}
    )
    stores = _pool_estimates(series, stores, store_day_keys)
    chain = _pool_estimates(stores, chain, ["date"]).withColumn(
        "reconciled_forecast", F.col("estimate")
    )
    stores = _disaggregate(stores, chain, ["date"])
    series = _disaggregate(series, stores, store_day_keys)

    def level_column(name: str) -> Column:
        return F.lit(name).alias("level")

    return (
        series.select(level_column("series"), "*")
        .unionByName(
            stores.select(level_column("store"), "*"), allowMissingColumns=True
        )
        .unionByName(chain.select(level_column("chain"), "*"), allowMissingColumns=True)
        .select("date", "level", *SERIES_KEY, "base_forecast", "reconciled_forecast")
    )
