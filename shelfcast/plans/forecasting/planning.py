"""Jobs that turn model forecasts into the chain's operational demand plan."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.harmonics import forecast_harmonic
from shelfcast.models.nightly import RUN_SERIES_KEYS, forecast_nightly_runs
from shelfcast.models.reconciliation import reconcile
from shelfcast.models.recursive import forecast_days
from shelfcast.models.ridge import RidgeModel, fit_once
from shelfcast.models.seasonal import forecast_seasonal
from shelfcast.operators.days import resample_daily_totals
from shelfcast.operators.model_tables import build_baseline_table
from shelfcast.operators.splits import training_rows
from shelfcast.panel import HORIZON_DAYS
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.outputs import Output
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import read_tables

_INPUTS = ("sales_horizon", "sales_history", "stores")


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile series, store and chain forecasts so that they add up, with minimal adjustment."""
    horizon, history, stores = read_tables(spark, data_dir, *_INPUTS)
    model = RidgeModel.fit(
        training_rows(build_baseline_table(history, stores, with_id=False))
    )
    return reconcile(
        forecast_days(model, horizon, history, stores).withColumnRenamed(
            "pred_sales", "forecast"
        ),
        forecast_harmonic(resample_daily_totals(history, ["store_nbr"]), ["store_nbr"]),
        forecast_seasonal(resample_daily_totals(history)),
    )


def nightly_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_night: int = 1,
    last_night: int = HORIZON_DAYS,
    skip_published: bool = False,
) -> DataFrame:
    """Re-forecast the remaining horizon for a range of nightly runs; return all stored versions.

    Night 1 is the day after the history ends. Each run uses the sales updates received before it
    and the ridge model saved by the first run. All runs are published together and overwrite only
    their own partitions. With ``skip_published``, existing partitions are left unchanged.
    """
    if not 1 <= first_night <= last_night:
        raise ValueError(
            "Nights count from 1, and the last cannot come before the first."
        )
    output_dir = output_dir or new_scratch_path(spark, "nightly")
    horizon, history, stores, updates = read_tables(
        spark, data_dir, *_INPUTS, "sales_updates"
    )
    model = fit_once(Output.of_job(spark, output_dir, "nightly_model"), history, stores)
    keys = [*RUN_SERIES_KEYS, "date"]
    table = KeyedTable(
        spark, f"{output_dir}/nightly_forecasts", keys, "string(run_date)"
    )

    (end_date,) = history.agg({"date": "max"}).first()
    run_dates = [
        end_date + datetime.timedelta(days=n)
        for n in range(first_night, last_night + 1)
    ]
    published = table.partitions() if skip_published else set()
    if run_dates := [
        run_date for run_date in run_dates if run_date.isoformat() not in published
    ]:
        forecasts = forecast_nightly_runs(
            model, run_dates, horizon, history, stores, updates
        )
        table.replace(forecasts, [run_date.isoformat() for run_date in run_dates])
    return table.read()
