"""Forecast error metrics, overall and by segment.

Inputs contain observed ``sales`` and ``pred_sales``. Demand cannot be negative, so predictions
are clipped at 0 before scoring. Log error requires sales above -1; other rows are counted but
excluded from the RMSLE.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.calendar import weekend_label
from shelfcast.functions.values import as_label, clip_at_zero, divide_if_positive
from shelfcast.operators.days import first_date, aggregate_latest_values
from shelfcast.operators.enrich import add_event_count, add_store_attributes
from shelfcast.operators.ordering import with_ranks
from shelfcast.operators.reshape import unpivot
from shelfcast.operators.splits import is_after_cutoff
from shelfcast.panel import SERIES_DAY_KEY
from shelfcast.sources.scratch import materialize

# Default number of entries in the worst and best rankings.
DEFAULT_TOP_N = 10


def prediction() -> Column:
    """Return the prediction clipped at zero for scoring."""
    return clip_at_zero("pred_sales")


def is_scorable() -> Column:
    """Return whether the row's log error is defined."""
    return F.col("pred_sales").isNotNull() & (F.col("sales") > -1)


def row_error() -> Column:
    """Return the row's squared log error."""
    return metrics.squared_log_error("sales", prediction()).alias("squared_log_error")


def error_scores() -> list[Column]:
    """Return ``rmse`` and ``rmsle`` aggregates, each over the rows where it is defined."""
    return [
        metrics.rmse("sales", prediction()).alias("rmse"),
        metrics.rmsle("sales", prediction()).alias("rmsle"),
    ]


def accuracy(
    df: DataFrame, keys: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Compute raw RMSE, clipped RMSE, RMSLE and invalid row counts per group.

    With ``strict``, a missing or out-of-range value fails the query instead.
    """
    is_missing = F.col("sales").isNull() | F.col("pred_sales").isNull()
    if strict:
        error_message = F.format_string(
            "Cannot score sales %s against prediction %s.", "sales", "pred_sales"
        )
        df = df.filter(
            F.when(is_scorable(), True).otherwise(F.raise_error(error_message))
        )
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_missing).alias("n_missing"),
        F.count_if(~is_missing & ~is_scorable()).alias("n_out_of_range"),
        metrics.rmse("sales", "pred_sales").alias("raw_rmse"),
        *error_scores(),
    )


def rank_by_error(
    scores_df: DataFrame, keys: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Add ``worst_rank`` within each group, by descending ``rmsle`` and then ``tiebreaker``."""
    order_by = [metrics.round_for_ranking("rmsle").desc_nulls_last(), tiebreaker]
    return with_ranks(scores_df, keys, order_by, "worst_rank")


def validation_error_by_group(df: DataFrame, group_col: str) -> DataFrame:
    """Compute row count, RMSLE and rank per ``group_col`` value after the validation cutoff.

    Errors are pre-aggregated by day, so one pass yields both the cutoff and the scores.
    """
    daily_df = materialize(
        df.groupBy(group_col, "date").agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_scorable()).alias("n_scored"),
            F.sum(row_error()).alias("errors"),
        )
    )
    rmsle = F.sqrt(F.try_divide(F.sum("errors"), F.sum("n_scored"))).alias("rmsle")
    grouped = daily_df.filter(is_after_cutoff(daily_df)).groupBy(group_col)
    return rank_by_error(
        grouped.agg(F.sum("n_rows").alias("n_rows"), rmsle), (), group_col
    )


def error_by_segment(
    df: DataFrame,
    keys: Sequence[str] = (),
    top_n: int = DEFAULT_TOP_N,
    dimensions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Rank the non-null values of several dimensions by RMSLE, in one pass.

    The default dimensions are store, family, month and weekday vs. weekend. ``in_worst`` and
    ``in_best`` flag the first and last ``top_n`` values of each dimension.
    """
    dimensions = dimensions or {
        "store_nbr": F.col("store_nbr"),
        "family": F.col("family"),
        "month": F.month("date"),
        "weekday_vs_weekend": weekend_label("date"),
    }
    dimension = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    group_value = F.coalesce(*[F.col(name).cast("string") for name in dimensions])
    scores_df = (
        df.withColumns({**dimensions, "error": row_error()})
        .groupingSets([[*keys, name] for name in dimensions], *keys, *dimensions)
        .agg(
            dimension.alias("dimension"),
            F.count("*").alias("n_rows"),
            F.sqrt(F.avg("error")).alias("rmsle"),
        )
        .select(*keys, "dimension", group_value.alias("group_value"), "n_rows", "rmsle")
        .dropna(subset="group_value")
    )
    rank_keys = [*keys, "dimension"]
    ranked_df = rank_by_error(scores_df, rank_keys, "group_value")
    return ranked_df.join(ranked_df.groupBy(rank_keys).count(), rank_keys).select(
        *ranked_df.columns,
        (F.col("worst_rank") <= top_n).alias("in_worst"),
        (F.col("worst_rank") > F.col("count") - top_n).alias("in_best"),
    )


def error_by_context(
    forecasts_df: DataFrame,
    stores_df: DataFrame,
    history_df: DataFrame,
    events_df: DataFrame,
) -> DataFrame:
    """Compute each forecaster's error by store type, store cluster, promotion and event day."""
    recent_history_df = history_df.filter(F.col("date") >= first_date(forecasts_df))
    promotions_df = materialize(
        aggregate_latest_values(recent_history_df, "onpromotion")
    )
    df = forecasts_df.filter(is_scorable()).join(
        promotions_df, list(SERIES_DAY_KEY), "left"
    )
    df = add_event_count(add_store_attributes(df, stores_df), events_df)

    def to_yes_no(count_col: str) -> Column:
        return F.when(F.col(count_col) > 0, "yes").when(F.col(count_col) <= 0, "no")

    contexts = {
        "type": F.col("type"),
        "cluster": F.col("cluster"),
        "promotion": to_yes_no("onpromotion"),
        "event": to_yes_no("n_events"),
    }
    agg_exprs = {
        "n_rows": F.count("*"),
        "squares": F.sum(metrics.squared_error("sales", prediction())),
        "log_squares": F.sum(row_error()),
    }
    grouped = df.withColumns(contexts).groupBy("forecaster", *contexts)
    grouped = grouped.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    labels = {name: as_label(name) for name in contexts}
    return (
        unpivot(grouped, ["forecaster", *agg_exprs], labels, "context", "group_value")
        .groupBy("forecaster", "context", "group_value")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sqrt(F.sum("squares") / F.sum("n_rows")).alias("rmse"),
            F.sqrt(F.sum("log_squares") / F.sum("n_rows")).alias("rmsle"),
        )
    )


def bias(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum over- and under-forecast units per group, ignoring null sales or predictions.

    ``bias`` is their difference and ``wape`` is their sum, both as fractions of total sales.
    """
    error = prediction() - F.col("sales")
    surplus = F.sum(clip_at_zero(error))
    shortfall = F.sum(clip_at_zero(-error))
    return (
        df.dropna(subset=["sales", "pred_sales"])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("sales").alias("total_sales"),
            surplus.alias("surplus_units"),
            shortfall.alias("shortfall_units"),
            divide_if_positive(surplus - shortfall, F.sum("sales")).alias("bias"),
            divide_if_positive(surplus + shortfall, F.sum("sales")).alias("wape"),
        )
    )


def negative_predictions(df: DataFrame) -> DataFrame:
    """Return rows with negative predictions, adding their squared log error after clipping."""
    negative_df = df.filter(F.col("pred_sales") < 0)
    return negative_df.withColumn("clipped_squared_log_error", row_error())


def largest_errors(
    df: DataFrame, keys: Sequence[str], top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` rows with the largest squared log error in each group.

    Spark applies the limit in every task before the shuffle, so large groups are safe.
    """
    tiebreakers = ["date", "store_nbr", "sales", "pred_sales"]
    window = Window.partitionBy(*keys).orderBy(
        metrics.round_for_ranking("squared_log_error").desc(), *tiebreakers
    )
    return (
        df.filter(is_scorable())
        .select(*keys, *tiebreakers, row_error())
        .withColumn("position", F.row_number().over(window))
        .filter(F.col("position") <= top_n)
        .select(*keys, "position", *tiebreakers, "squared_log_error")
    )
