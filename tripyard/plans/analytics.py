"""Runnable analytics over a folder of raw tables: models, forecast, network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import forecast, models, network
from tripyard.plans import layers


def fare_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """December fares predicted by a model trained on January to November."""
    return models.fare_prediction(layers.silver_trips(spark, data_dir))


def tip_amount_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """December card tips predicted from the trip and its fare."""
    return models.tip_amount_prediction(layers.silver_trips(spark, data_dir))


def trip_duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """December trip minutes predicted from pickup-time facts."""
    return models.trip_duration_prediction(layers.silver_trips(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly December pickups of the 20 busiest zones, actual and forecast."""
    return forecast.demand_forecast(layers.silver_trips(spark, data_dir))


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone importance in the trip network by weighted PageRank."""
    return network.pagerank(layers.fact_trips(spark, data_dir))


def zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones in eight clusters by the shape of their daily demand."""
    return network.zone_clusters(layers.fact_trips(spark, data_dir))
