"""Hourly pickup forecasts for the busiest zones.

The forecast for an hour is the mean pickup count of the same zone, weekday
and hour over all whole weeks of the history before the forecast month -- a
seasonal mean that smooths the week-to-week noise a same-hour-last-week
forecast carries. Everything is aggregates: pickups per (zone, weekday, hour)
and per (zone, hour), joined on keys; the hour grid is generated per zone with
``sequence``, not by pairing tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ts(value: dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def demand_forecast(
    silver: DataFrame,
    month_start: dt.datetime = dt.datetime(2023, 12, 1),
    month_end: dt.datetime = dt.datetime(2024, 1, 1),
    history_start: dt.datetime = dt.datetime(2023, 1, 1),
    zones: int = 20,
) -> DataFrame:
    """Per target zone and hour of the forecast month: actual and forecast pickups.

    Target zones are the ``zones`` pickup zones with the most trips in
    [history_start, month_start), ties to the smaller id. The forecast uses
    only rows picked up before ``month_start``.
    """
    pickups = silver.where(F.col("pickup_location_id").isNotNull()).select(
        F.col("pickup_location_id").cast("int").alias("pickup_location_id"), "pickup_datetime"
    )
    history = pickups.where(
        (F.col("pickup_datetime") >= _ts(history_start)) & (F.col("pickup_datetime") < _ts(month_start))
    )
    busiest = (
        history.groupBy("pickup_location_id")
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn(
            "__r",
            F.row_number().over(Window.orderBy(F.col("__n").desc(), F.col("pickup_location_id").asc())),
        )
        .where(F.col("__r") <= zones)
        .select("pickup_location_id")
    )
    busiest = F.broadcast(busiest)
    weeks = (month_start - history_start).days // 7
    window_start = month_start - dt.timedelta(weeks=weeks)
    recent = history.where(F.col("pickup_datetime") >= _ts(window_start)).join(busiest, "pickup_location_id")
    seasonal = recent.groupBy(
        "pickup_location_id",
        F.weekday("pickup_datetime").alias("__dow"),
        F.hour("pickup_datetime").alias("__hour"),
    ).agg((F.count(F.lit(1)) / F.lit(float(weeks))).alias("forecast_trips"))
    grid = busiest.select(
        "pickup_location_id",
        F.explode(
            F.sequence(_ts(month_start), _ts(month_end - dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour_start"),
    ).withColumns({"__dow": F.weekday("hour_start"), "__hour": F.hour("hour_start")})
    actual = (
        pickups.where(
            (F.col("pickup_datetime") >= _ts(month_start)) & (F.col("pickup_datetime") < _ts(month_end))
        )
        .join(busiest, "pickup_location_id")
        .groupBy("pickup_location_id", F.date_trunc("hour", "pickup_datetime").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("actual_trips"))
    )
    return (
        grid.join(seasonal, ["pickup_location_id", "__dow", "__hour"], "left")
        .join(actual, ["pickup_location_id", "hour_start"], "left")
        .select(
            "pickup_location_id",
            "hour_start",
            F.coalesce("actual_trips", F.lit(0)).cast("bigint").alias("actual_trips"),
            F.coalesce("forecast_trips", F.lit(0.0)).cast("double").alias("forecast_trips"),
        )
    )
