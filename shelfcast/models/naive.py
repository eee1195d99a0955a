"""Naive forecasts that need no training and serve as baselines for the other models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import integer_divide
from shelfcast.operators.accuracy import error_scores
from shelfcast.operators.days import last_date
from shelfcast.operators.reshape import unpivot
from shelfcast.panel import DAYS_PER_WEEK, HORIZON_DAYS, SERIES_KEY


def backtest_naive(history: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Backtest 'last_value', 'same_weekday' and 'mean_7' at every step of the horizon.

    Forecast origins are spaced one horizon apart across the full history. A series is included in
    a fold only if it has non-null sales on all 7 days up to the origin.

    A single aggregation per series and fold selects the latest row for each day and pivots the
    days into arrays. This avoids a sort and deduplicates rows before the shuffle.
    """
    age = F.datediff(last_date(history), "date")
    # The origin of fold k is k horizons before the last date. Each day is scored in one fold, and
    # is also an input to every fold whose origin falls 0 to 6 days after it.
    test_fold = integer_divide("age", horizon) + 1
    first_fold = integer_divide(F.col("age") + horizon - DAYS_PER_WEEK, horizon)
    fold_rows = (
        history.withColumn("age", age)
        .withColumn(
            "fold", F.explode(F.sequence(F.greatest(first_fold, F.lit(1)), test_fold))
        )
        .withColumn("step", F.col("fold") * horizon - F.col("age"))
    )

    def pivot_sales(steps: range) -> Column:
        return F.array(
            [F.max_by("sales", F.when(F.col("step") == n, F.col("id"))) for n in steps]
        )

    folds = fold_rows.groupBy(*SERIES_KEY, "fold").agg(
        pivot_sales(range(1 - DAYS_PER_WEEK, 1)).alias("week"),
        pivot_sales(range(1, horizon + 1)).alias("future"),
    )
    week = F.col("week")
    test_df = (
        folds.withColumn(
            "mean", sum(week[day] for day in range(DAYS_PER_WEEK)) / DAYS_PER_WEEK
        )
        .filter(F.col("mean").isNotNull())
        .select("week", "mean", F.posexplode("future").alias("offset", "sales"))
        .filter(F.col("sales") > -1)
    )
    methods = {
        "last_value": week[DAYS_PER_WEEK - 1],
        "same_weekday": week[F.col("offset") % DAYS_PER_WEEK],
        "mean_7": F.col("mean"),
    }
    return (
        unpivot(test_df, ["offset", "sales"], methods, "method", "pred_sales")
        .groupBy("method", (F.col("offset") + 1).alias("step"))
        .agg(F.count("*").alias("n_scored"), *error_scores())
    )
