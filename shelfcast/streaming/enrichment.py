"""Streams that enrich or score incoming rows and append them exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.ridge import RidgeModel
from shelfcast.operators import enrich
from shelfcast.operators.horizon import (
    closing_levels,
    planned_features,
    with_closing_levels,
)
from shelfcast.panel import ROW_ID_COLUMNS
from shelfcast.streaming.sinks import RunningStream, Sink


def start_report_enrichment(
    reports: DataFrame, stores: DataFrame, oil: DataFrame, events: DataFrame, sink: Sink
) -> RunningStream:
    """Append non-withdrawn reports with store attributes, oil price, event count and weekday."""
    df = (
        reports.filter(~F.col("withdrawn"))
        .drop("withdrawn")
        .dropDuplicates(["update_id"])
    )
    df = enrich.add_oil_price(enrich.add_store_attributes(df, stores), oil)
    df = enrich.add_event_count(df, events)
    return sink.append(df.withColumn("dayofweek", F.weekday("date")))


def score_horizon_stream(
    plans: DataFrame,
    model: RidgeModel,
    history: DataFrame,
    stores: DataFrame,
    sink: Sink,
) -> RunningStream:
    """Append a prediction for every incoming horizon row.

    Plans can arrive out of order, so recursive forecasting is not possible. The weekly lag and
    rolling mean are approximated by the latest sales on the same weekday and the mean of the
    last seven sales values.
    """
    levels = closing_levels(history)
    features = with_closing_levels(
        planned_features(plans, history, stores), levels
    ).withColumns(
        {
            "lag7": F.zeroifnull("last_same_weekday"),
            "roll7": F.zeroifnull("last_mean_7"),
        }
    )
    return sink.append(model.predict(features).select(*ROW_ID_COLUMNS, "pred_sales"))
