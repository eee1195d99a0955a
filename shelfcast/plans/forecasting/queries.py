"""Forecasts and backtests at chain, store and series level."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import harmonics, intermittent, naive, selection
from shelfcast.operators import peers
from shelfcast.operators.days import resample_daily, resample_daily_totals
from shelfcast.panel import HORIZON_DAYS, SERIES_KEY
from shelfcast.sources.files import write_table
from shelfcast.sources.outputs import Output
from shelfcast.sources.tables import read_table, read_tables


def naive_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three naive forecasts over the full history and return errors per horizon step."""
    return naive.backtest_naive(read_table(spark, data_dir, "sales_history"))


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast series that are too new for lag features using the same family in similar stores."""
    tables = read_tables(spark, data_dir, "sales_history", "sales_horizon", "stores")
    return peers.forecast_new_series(*tables)


def smooth_seasonal_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each store's total from a trend, weekday effects and smooth yearly seasonality."""
    totals = resample_daily_totals(
        read_table(spark, data_dir, "sales_history"), ["store_nbr"]
    )
    return harmonics.forecast_harmonic(totals, ["store_nbr"], horizon=horizon)


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' daily demand as probability times size, for intermittent demand."""
    return intermittent.forecast_intermittent(
        read_table(spark, data_dir, "sales_history")
    )


def forecast_method_selection(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Select the best forecasting method for each series by backtesting on its most recent days."""
    return selection.select_best_methods(
        read_table(spark, data_dir, "sales_history"), horizon
    )
