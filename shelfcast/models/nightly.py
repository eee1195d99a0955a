"""Reforecast the remaining horizon from point-in-time data for each nightly run."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.recursive import (
    BaselineModel,
    pack_plans,
    planned_days,
    walk_plans,
)
from shelfcast.operators.days import aggregate_latest_values
from shelfcast.operators.horizon import latest_rows, latest_values, without_early_rows
from shelfcast.operators.lags import WEEKLY_LAGS
from shelfcast.operators.skew import Crowding
from shelfcast.operators.updates import winning_reports
from shelfcast.panel import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.sources.scratch import materialize

RUN_SERIES_KEYS = ("run_date", *SERIES_KEY)


def _explode_run_dates(run_dates: Sequence[datetime.date]) -> Column:
    return F.explode(F.lit(list(run_dates))).alias("run_date")


def _sales_as_of_runs(
    history: DataFrame, reports: DataFrame, run_dates: Sequence[datetime.date]
) -> DataFrame:
    """Return each series' ``last_date`` and latest ``values`` as of the start of each run.

    Only days with reports vary between runs. Other days can be pruned to the lookback window.
    """
    spark = history.sparkSession
    join_keys = list(SERIES_DAY_KEY)
    lookback = WEEKLY_LAGS.lookback

    def exclude_reported(df: DataFrame) -> DataFrame:
        return df.join(reports, join_keys, "left_anti").dropna()

    pruned_df = without_early_rows(
        history,
        lookback,
        usable=lambda df: exclude_reported(aggregate_latest_values(df, "sales")),
    )
    daily_sales = materialize(aggregate_latest_values(pruned_df, "sales")).withColumn(
        "withdrawn", F.lit(False)
    )
    dated_reports = reports.withColumn("received_on", F.col("received_at").cast("date"))
    candidates = materialize(
        latest_rows(exclude_reported(daily_sales), lookback, ["date"])
        .unionByName(
            daily_sales.join(reports, join_keys, "left_semi"), allowMissingColumns=True
        )
        .unionByName(
            winning_reports(dated_reports, ["received_on"]), allowMissingColumns=True
        )
    )
    # Repartition by series before exploding the run dates to avoid shuffling the replicated rows.
    n_partitions = Crowding(None, candidates.count() * len(run_dates)).n_tasks(spark)
    versions = (
        candidates.repartition(
            n_partitions or spark.sparkContext.defaultParallelism, *SERIES_KEY
        )
        .select("*", _explode_run_dates(run_dates))
        .filter(F.greatest("date", "received_on") < F.col("run_date"))
    )
    snapshots = winning_reports(versions, ["run_date"]).filter(~F.col("withdrawn"))
    return latest_values(
        snapshots.dropna(subset="sales"), lookback, ["date"], RUN_SERIES_KEYS
    )


def forecast_nightly_runs(
    model: BaselineModel,
    run_dates: Sequence[datetime.date],
    horizon: DataFrame,
    history: DataFrame,
    stores: DataFrame,
    reports: DataFrame,
) -> DataFrame:
    """Forecast the horizon from each ``run_date`` onward, computing all runs in one pass.

    Each run uses only the reports received before its date. It forecasts recursively from each
    series' last observed date, ``known_through``, and never uses another run's predictions.
    """
    entries = F.collect_list(F.struct("run_date", F.struct("last_date", "values")))
    by_series = _sales_as_of_runs(history, reports, run_dates).groupBy(*SERIES_KEY)
    snapshots = by_series.agg(F.map_from_entries(entries).alias("by_run"))
    snapshot = F.try_element_at("by_run", "run_date")
    cutoff = F.col("known_through")
    runs = (
        pack_plans(planned_days(model, horizon, history, stores))
        .join(snapshots, list(SERIES_KEY), "left")
        .select("*", _explode_run_dates(run_dates))
        .withColumns(
            {"known_through": snapshot["last_date"], "values": snapshot["values"]}
        )
        .withColumn(
            "plan", F.filter("plan", lambda day: cutoff.isNull() | (day.date > cutoff))
        )
        .filter(F.size("plan") > 0)
    )
    return (
        walk_plans(
            runs,
            WEEKLY_LAGS,
            model.predict_prepared,
            (*RUN_SERIES_KEYS, "known_through"),
        )
        .filter(F.col("date") >= F.col("run_date"))
        .select(*RUN_SERIES_KEYS, "date", "known_through", "pred_sales")
    )
