"""How many rides could be saved if passengers on the same route shared a cab."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.keys import without_repeats

ROUTE = ("pickup_location_id", "dropoff_location_id")


def pooled_ride_potential(fact: DataFrame, wait_seconds: int = 300) -> DataFrame:
    """Per pickup zone, the most pairs of trips that could share a cab.

    Two trips can share when they have the same route and start at most ``wait_seconds``
    apart. Along a route, trips form runs in which each starts soon after the one before;
    pairing neighbours saves half of each run, rounded down, and no pairing saves more.

    Runs are found within each day first and joined across midnight after. A window thus
    orders the instants of one route and day, or the runs of one route, of which a day
    holds few however many trips there are.
    """
    wait = wait_seconds * 1_000_000
    instants = (
        without_repeats(fact.dropna(subset=list(ROUTE)), [*ROUTE, "pickup_datetime"])
        .groupBy(*ROUTE, F.unix_micros(F.col("pickup_datetime").cast("timestamp")).alias("at"))
        .agg(F.count("*").alias("trips"))
        .withColumn("day", F.floor(F.col("at") / F.lit(86_400_000_000)))
    )
    daily = _runs(instants.withColumns({"first": F.col("at"), "last": F.col("at")}), (*ROUTE, "day"), wait)
    runs = _runs(daily, ROUTE, wait)
    zones = runs.groupBy("pickup_location_id").agg(
        F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("rides_saved")
    )
    return zones.withColumn("saved_share", F.col("rides_saved") / F.col("trips"))


def _runs(spans: DataFrame, keys: tuple[str, ...], wait: int) -> DataFrame:
    """Join spans that start at most ``wait`` after the one before ends."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    gap = F.col("first") - F.lag("last").over(in_order)
    numbered = spans.withColumn("__new", F.when(gap <= wait, 0).otherwise(1)).withColumn("__run", F.sum("__new").over(in_order))
    return numbered.groupBy(*keys, "__run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")
    ).drop("__run")
