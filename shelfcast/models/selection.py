"""Per-series model selection among the local forecasting methods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import round_for_ranking, rmsle
from shelfcast.functions.values import clip_at_zero
from shelfcast.models.intermittent import forecast_intermittent
from shelfcast.models.seasonal import forecast_seasonal
from shelfcast.models.smoothing import forecast_smoothed
from shelfcast.operators.days import date_span, aggregate_latest_values, resample_daily
from shelfcast.panel import HORIZON_DAYS, SERIES_KEY, SERIES_DAY_KEY


def select_best_methods(history: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return each method's RMSLE and the ``best_method`` per series on the last ``horizon`` days.

    Each method forecasts from the series' last training date through the end of the holdout.
    To keep scores comparable, a method is scored only if it covers all of the series' holdout
    days. Ties go to the simpler method.
    """
    _, end_date = date_span(history)
    is_holdout = F.col("date") > F.date_sub(end_date, horizon)
    train_df = history.filter(~is_holdout)
    daily_sales = resample_daily(train_df)
    methods_by_complexity = {
        "intermittent": forecast_intermittent(train_df).withColumnRenamed(
            "daily_forecast", "forecast"
        ),
        "smoothing": forecast_smoothed(daily_sales, SERIES_KEY, until=end_date),
        "seasonal": forecast_seasonal(daily_sales, SERIES_KEY, until=end_date),
    }
    holdout_df = aggregate_latest_values(history.filter(is_holdout), "sales").filter(
        F.col("sales") > -1
    )
    for method, forecasts in methods_by_complexity.items():
        keys = [name for name in SERIES_DAY_KEY if name in forecasts.columns]
        holdout_df = holdout_df.join(
            forecasts.select(*keys, F.col("forecast").alias(method)), keys, "left"
        )

    def score(method: str) -> Column:
        return F.when(
            F.count(method) == F.count("*"), rmsle("sales", clip_at_zero(method))
        )

    best_score = F.least(
        *[round_for_ranking(score(method)) for method in methods_by_complexity]
    )
    best_methods = [
        F.when(round_for_ranking(score(method)) == best_score, method)
        for method in methods_by_complexity
    ]
    return holdout_df.groupBy(*SERIES_KEY).agg(
        F.count("*").cast("int").alias("n_days"),
        *[score(method).alias(f"{method}_rmsle") for method in methods_by_complexity],
        F.coalesce(*best_methods).alias("best_method"),
    )
