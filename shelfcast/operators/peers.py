"""Peer features and cold-start forecasts from sales of the same family in similar stores.

To avoid a self-join on stores, each group is aggregated once and a store's own contribution is
subtracted. Sales too large to subtract without precision loss are tracked separately and added.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import clip_at_zero
from shelfcast.operators.days import trailing_days_window, in_last_days
from shelfcast.operators.skew import Crowding
from shelfcast.panel import ROW_ID_COLUMNS, SERIES_KEY, SERIES_DAY_KEY
from shelfcast.sources.scratch import materialize

_SUM_COMPONENTS = ("rows", "whole", "fraction")
_EXTREME_SALES_THRESHOLD = 1e9


def _with_sum_components(history: DataFrame) -> DataFrame:
    """Add each row's contribution to the group sums: count, integer part and fractional part.

    Integer parts are summed separately because those sums are exact, so subtracting a store's
    own spike leaves no floating-point error from it in the peer total.
    """
    sales = F.when(_is_extreme(), 0.0).otherwise(F.col("sales"))
    rounded = F.rint(sales)
    parts = {
        "rows": sales.isNotNull().cast("long"),
        "whole": rounded,
        "fraction": sales - rounded,
    }
    return history.withColumns(parts)


def _is_extreme() -> Column:
    return F.abs("sales") > _EXTREME_SALES_THRESHOLD


def _with_extreme_store_totals(
    sums: DataFrame, df: DataFrame, keys: list[str], group: str
) -> DataFrame:
    """Join an array of per-store extreme sales totals to each group's sums."""
    total = F.sum("sales").alias("total")
    store_totals = df.filter(_is_extreme()).groupBy(*keys, "store_nbr").agg(total)
    extremes = F.collect_list(F.struct("store_nbr", "total")).alias(f"{group}_extremes")
    return sums.join(store_totals.groupBy(keys).agg(extremes), keys, "left")


def _sums(prefix: str = "") -> list[Column]:
    return [F.sum(part).alias(prefix + part) for part in _SUM_COMPONENTS]


def _leave_one_out_stats(group: str) -> tuple[Column, Column]:
    """Return a group's row count and mean sales, excluding the current store (``own_*`` sums)."""
    n_rows, integer_sum, fraction_sum = (
        F.col(f"{group}_{part}") - F.zeroifnull(f"own_{part}")
        for part in _SUM_COMPONENTS
    )
    peer_extremes = F.filter(
        f"{group}_extremes", lambda store: store["store_nbr"] != F.col("store_nbr")
    )
    extreme_sum = F.aggregate(
        peer_extremes, F.lit(0.0), lambda acc, store: acc + store["total"]
    )
    return F.zeroifnull(n_rows), F.try_divide(
        integer_sum + fraction_sum + F.zeroifnull(extreme_sum), n_rows
    )


def _with_cluster(df: DataFrame, stores: DataFrame) -> DataFrame:
    return df.join(stores.select("store_nbr", "cluster"), "store_nbr", "left")


def previous_day_peer_sales(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each row's previous-day mean family sales across the other stores in its cluster."""
    clustered = _with_cluster(history, stores)
    keys = ["cluster", "family", "date"]
    sums = _with_sum_components(clustered).groupBy(keys).agg(*_sums("cluster_"))
    sums = _with_extreme_store_totals(sums, clustered, keys, "cluster")
    lagged_sums = materialize(sums.withColumn("date", F.date_add("date", 1)))
    own_sums = {
        f"own_{part}": F.sum(part).over(trailing_days_window(1, 1))
        for part in _SUM_COMPONENTS
    }
    peer_cols = dict(
        zip(
            ("n_peer_rows", "peer_mean_lag_1d"),
            _leave_one_out_stats("cluster"),
            strict=True,
        )
    )

    def with_peer_stats(df: DataFrame) -> DataFrame:
        df = df.withColumn("epoch_day", F.unix_date("date")).withColumns(own_sums)
        return df.join(lagged_sums, keys, "left").withColumns(peer_cols)

    def compute_per_row(df: DataFrame) -> DataFrame:
        return with_peer_stats(_with_sum_components(df)).select(
            *ROW_ID_COLUMNS, *peer_cols
        )

    def compute_per_day(df: DataFrame) -> DataFrame:
        daily_df = (
            _with_sum_components(df).groupBy(*SERIES_DAY_KEY, "cluster").agg(*_sums())
        )
        daily_df = materialize(
            with_peer_stats(daily_df).select(*SERIES_DAY_KEY, *peer_cols)
        )
        return df.join(daily_df, list(SERIES_DAY_KEY)).select(
            *ROW_ID_COLUMNS, *peer_cols
        )

    return Crowding.measure(history, SERIES_KEY).apply(
        clustered, compute_per_row, compute_per_day
    )


def _build_forecast_struct(basis: str, n_rows: Column, mean: Column) -> Column:
    return F.struct(
        F.lit(basis).alias("basis"),
        n_rows.cast("long").alias("n_peer_rows"),
        clip_at_zero(mean).alias("pred_sales"),
    )


def forecast_new_series(
    history: DataFrame,
    horizon: DataFrame,
    stores: DataFrame,
    min_rows: int = 30,
    n_days: int = 30,
) -> DataFrame:
    """Forecast the horizon rows of series with fewer than ``min_rows`` rows of history.

    The forecast is the family's mean sales on that weekday over the last ``n_days`` days in the
    other stores of the cluster. Without such data, it falls back to all other stores, then to 0.
    """
    established = materialize(
        history.groupBy(*SERIES_KEY).count().filter(F.col("count") >= min_rows)
    )
    weekday = F.weekday("date").alias("weekday")
    df = horizon.join(established, list(SERIES_KEY), "left_anti").select(
        *ROW_ID_COLUMNS, weekday
    )

    recent = _with_sum_components(history.filter(in_last_days(history, n_days))).select(
        "*", weekday
    )
    sums = materialize(
        _with_cluster(recent.groupBy(*SERIES_KEY, "weekday").agg(*_sums()), stores)
    )
    own_sums = sums.drop("cluster").withColumnsRenamed(
        {part: f"own_{part}" for part in _SUM_COMPONENTS}
    )
    df = _with_cluster(df, stores).join(own_sums, [*SERIES_KEY, "weekday"], "left")

    peer_groups = {
        "cluster": ["cluster", "family", "weekday"],
        "family": ["family", "weekday"],
    }
    candidates = []
    for group, keys in peer_groups.items():
        totals = sums.groupBy(keys).agg(*_sums(f"{group}_"))
        totals = _with_extreme_store_totals(
            totals, _with_cluster(recent, stores), keys, group
        )
        df = df.join(materialize(totals), keys, "left")
        n_rows, mean = _leave_one_out_stats(group)
        candidates.append(
            F.when(n_rows > 0, _build_forecast_struct(group, n_rows, mean))
        )
    forecast = F.coalesce(
        *candidates, _build_forecast_struct("none", F.lit(0), F.lit(0.0))
    )
    return df.withColumn("chosen", forecast).select(*ROW_ID_COLUMNS, "chosen.*")
