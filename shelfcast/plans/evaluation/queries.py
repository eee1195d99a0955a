"""Error reports for the planning tools' past forecasts and for a naive baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import accuracy, forecasters
from shelfcast.operators.accuracy import DEFAULT_TOP_N
from shelfcast.operators.model_tables import get_baseline_rows
from shelfcast.plans.evaluation.report import write_error_report
from shelfcast.sources.outputs import Output
from shelfcast.sources.tables import read_table, read_tables


def forecast_error_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_listed: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank each forecaster's stores, families, months and weekdays or weekends by RMSLE."""
    forecasts = read_table(spark, data_dir, "past_forecasts")
    with Output.of_job(
        spark, output_dir, "forecast_error_report"
    ).publish() as publish_dir:
        return write_error_report(forecasts, publish_dir, ["forecaster"], n_listed)


def forecast_accuracy(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute RMSE and RMSLE per forecaster. If ``strict``, fail on rows that cannot be scored."""
    return accuracy.accuracy(
        read_table(spark, data_dir, "past_forecasts"), ["forecaster"], strict
    )


def forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure over- or under-forecasting per forecaster and family, which RMSLE does not show."""
    return accuracy.bias(
        read_table(spark, data_dir, "past_forecasts"), ["forecaster", "family"]
    )


def negative_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative predictions with the error that remains after clipping them to zero."""
    forecasts = read_table(
        spark, data_dir, "past_forecasts", where=F.col("pred_sales") < 0
    )
    return accuracy.negative_predictions(forecasts)


def largest_forecast_misses(
    spark: SparkSession, data_dir: str, n_listed: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the rows with the largest errors for each forecaster and family."""
    forecasts = read_table(spark, data_dir, "past_forecasts")
    return accuracy.largest_errors(forecasts, ["forecaster", "family"], n_listed)


def trailing_mean_error_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank families by the error of a 7-row trailing mean on the most recent 20% of history."""
    baseline_df = get_baseline_rows(read_table(spark, data_dir, "sales_history"))
    predictions = baseline_df.withColumnRenamed("roll7", "pred_sales")
    return accuracy.validation_error_by_group(predictions, "family")


def error_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's error by store type, store cluster, promotion and event day."""
    table_names = ("past_forecasts", "stores", "sales_history", "holidays_events")
    return accuracy.error_by_context(*read_tables(spark, data_dir, *table_names))


def best_forecaster_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate forecaster for each series, compared on the same days."""
    return forecasters.best_per_series(read_table(spark, data_dir, "past_forecasts"))


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 90% prediction intervals on earlier days and measure coverage on the last 16 days."""
    return forecasters.interval_coverage(read_table(spark, data_dir, "past_forecasts"))


def forecast_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend forecasts into one per series and day, weighting forecasters by past accuracy."""
    return forecasters.blend_forecasts(read_table(spark, data_dir, "past_forecasts"))
