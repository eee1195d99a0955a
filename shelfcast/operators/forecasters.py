"""Model selection, blending and prediction interval calibration for multiple forecasters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.values import integer_divide
from shelfcast.operators.accuracy import is_scorable, prediction, row_error
from shelfcast.operators.days import in_last_days
from shelfcast.operators.distributions import cumulative_counts
from shelfcast.panel import HORIZON_DAYS, SERIES_KEY, SERIES_DAY_KEY

# Lower bound on MSE, so that a forecaster with zero historical error gets a finite weight.
_MIN_MSE = 1e-6


def best_per_series(forecasts: DataFrame) -> DataFrame:
    """Return the best forecaster and runner-up RMSLE per series, on days all its forecasters cover.

    Errors of duplicate rows are averaged first, limiting a series to one row per forecaster-day.
    """
    daily_errors = (
        forecasts.filter(is_scorable())
        .groupBy(*SERIES_DAY_KEY, "forecaster")
        .agg(F.avg(row_error()).alias("error"))
        .repartition(*SERIES_KEY)
    )
    n_forecasters = F.size(
        F.collect_set("forecaster").over(Window.partitionBy(*SERIES_KEY))
    )
    scores = (
        daily_errors.withColumn(
            "n_covering", F.count("*").over(Window.partitionBy(*SERIES_DAY_KEY))
        )
        .withColumn("n_forecasters", n_forecasters)
        .filter(F.col("n_covering") == F.col("n_forecasters"))
        .groupBy(*SERIES_KEY, "n_forecasters", "forecaster")
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.sqrt(F.avg("error")).alias("rmsle"),
        )
    )
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy(
        metrics.round_for_ranking("rmsle"), "forecaster"
    )
    ranked = scores.select(
        *SERIES_KEY,
        "n_forecasters",
        "n_days",
        F.col("forecaster").alias("best_forecaster"),
        F.col("rmsle").alias("best_rmsle"),
        F.lead("rmsle").over(rank_window).alias("runner_up_rmsle"),
        F.row_number().over(rank_window).alias("place"),
    )
    return ranked.filter(F.col("place") == 1).drop("place")


def blend_forecasts(forecasts: DataFrame, n_days: int = HORIZON_DAYS) -> DataFrame:
    """Blend forecasts into one prediction per series and day for the last ``n_days`` days.

    Each forecaster is weighted per family by its inverse mean squared error before that period.
    Forecasters with no error history for a family are excluded from its blend.
    """
    is_recent = in_last_days(forecasts, n_days)
    valid_forecasts = forecasts.dropna(subset="pred_sales")
    mse = F.avg(metrics.squared_error("sales", prediction()))
    weights = (
        valid_forecasts.filter(~is_recent & F.col("sales").isNotNull())
        .groupBy("forecaster", "family")
        .agg((1 / F.greatest(mse, F.lit(_MIN_MSE))).alias("weight"))
    )
    recent_predictions = (
        valid_forecasts.filter(is_recent)
        .groupBy("forecaster", *SERIES_DAY_KEY)
        .agg(F.avg(prediction()).alias("opinion"))
    )
    weighted_mean = F.try_divide(
        F.sum(F.col("weight") * F.col("opinion")), F.sum("weight")
    )
    # Clip because floating-point error can push the mean of equal predictions out of their range.
    clipped_mean = F.least(
        F.greatest(weighted_mean, F.min("opinion")), F.max("opinion")
    )
    return (
        recent_predictions.join(weights, ["forecaster", "family"])
        .groupBy("date", *SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("n_forecasters"),
            clipped_mean.alias("blended_sales"),
        )
    )


def interval_coverage(
    forecasts: DataFrame, n_test_days: int = HORIZON_DAYS, tail_percent: int = 5
) -> DataFrame:
    """Calibrate a residual interval and measure its test coverage per forecaster and family.

    The interval excludes ``tail_percent`` of the calibration residuals in each tail. Its bounds
    are exact order statistics, computed with the last ``n_test_days`` days held out.
    """
    keys = ["forecaster", "family"]
    residuals = forecasts.dropna(subset=["sales", "pred_sales"]).withColumns(
        {
            "value": F.col("sales") - prediction(),
            "is_test": in_last_days(forecasts, n_test_days),
        }
    )
    counts = cumulative_counts(residuals, keys, F.col("is_test"))

    def nearest_rank(percentile: int) -> Column:
        return integer_divide(F.col("all_earlier") * percentile + 99, 100)

    n_below = F.col("upto_earlier") - F.col("n_earlier")
    in_interval = (F.col("upto_earlier") >= nearest_rank(tail_percent)) & (
        n_below < nearest_rank(100 - tail_percent)
    )
    n_covered = F.sum(F.when(in_interval, F.col("n_later")))
    return (
        counts.filter(F.col("all_earlier") > 0)
        .groupBy(keys)
        .agg(
            F.sum("n_earlier").alias("n_calibration"),
            F.min(F.when(in_interval, F.col("value"))).alias("low_residual"),
            F.max(F.when(in_interval, F.col("value"))).alias("high_residual"),
            F.sum("n_later").alias("n_test"),
            F.try_divide(n_covered, F.sum("n_later")).alias("coverage"),
        )
    )
