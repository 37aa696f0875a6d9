"""Forecast hourly purchases for each territory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    HOUR,
    hour_of_day,
    local_date,
    to_micros,
    utc_hour,
)
from tillstream.messages import deduplicate_messages
from tillstream.operators.lookup import join_lookup
from tillstream.sources.territories import distinct_named_territories


def hourly_demand(purchases: DataFrame, territories: DataFrame) -> DataFrame:
    """Count distinct purchase messages per territory and UTC hour as ``actual``, omitting empty hours."""
    messages = deduplicate_messages(
        purchases.withColumn("hour_start", utc_hour("enqueuedtime")),
        "state",
        "hour_start",
    )
    with_territory = join_lookup(
        messages, distinct_named_territories(territories), "state"
    )
    return with_territory.groupBy("territory", "hour_start").agg(
        F.count("*").alias("actual")
    )


def forecast_demand(demand: DataFrame, start: datetime, hours: int) -> DataFrame:
    """Return an hourly ``forecast`` per territory for ``hours`` hours from ``start``, a UTC hour boundary.

    Individual territories are too noisy to model, so daily seasonality is estimated across all of them
    and allocated by volume share. Each hourly total is the median of the same hour on earlier weekdays
    or weekend days, which is robust to one-off spikes. Only data before ``start`` is used.
    """
    history = demand.filter(F.col("hour_start") < F.lit(start))
    hour_spine = history.agg(F.min("hour_start").alias("first")).select(
        _explode_hours("first", F.lit(start - HOUR))
    )
    totals = hour_spine.join(history, "hour_start", "left").groupBy("hour_start")
    totals = _with_calendar_features(
        totals.agg(F.coalesce(F.sum("actual"), F.lit(0)).alias("total"))
    )
    seasonality = totals.groupBy("hour").agg(
        F.median(F.when(F.col("weekend"), F.col("total"))).alias("on_weekends"),
        F.median(F.when(~F.col("weekend"), F.col("total"))).alias("on_weekdays"),
        F.median("total").alias("on_any_day"),
    )
    volumes = history.groupBy("territory").agg(F.sum("actual").alias("volume"))
    future = _with_calendar_features(
        volumes.select(
            "*", _explode_hours(F.lit(start), F.lit(start + (hours - 1) * HOUR))
        )
    )
    expected_total = F.coalesce(
        F.expr("IF(weekend, on_weekends, on_weekdays)"),
        "on_any_day",
        totals.agg(F.avg("total")).scalar(),
    )
    share = F.col("volume") / history.agg(F.sum("actual")).scalar()
    return future.join(seasonality, "hour", "left").select(
        "territory", "hour_start", (share * expected_total).alias("forecast")
    )


def _explode_hours(first: Column | str, last: Column) -> Column:
    epoch_micros = F.sequence(
        F.unix_micros(first), F.unix_micros(last), F.lit(to_micros(HOUR))
    )
    return F.explode(F.transform(epoch_micros, F.timestamp_micros)).alias("hour_start")


def _with_calendar_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "hour": hour_of_day("hour_start"),
            "weekend": F.weekday(local_date("hour_start")) >= 5,
        }
    )
