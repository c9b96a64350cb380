"""Reports built on exact medians: fares by zone, speeds, fare-per-mile outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.rounding import round_column
from tripyard.operators.lookups import label_zones
from tripyard.operators.quantiles import exact_median, null_safe_join


def fare_median_by_zone(fact: DataFrame) -> DataFrame:
    """Exact median fare per pickup zone and month (NULL zone its own group)."""
    keys = ["trip_year", "trip_month", "pickup_location_id"]
    counts = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"))
    medians = exact_median(fact, keys, F.col("fare_amount"), "median_fare")
    return null_safe_join(counts, medians, keys, "left").select(*keys, "trips", "median_fare")


def zone_hour_speeds(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean and exact median speed per pickup borough and hour of day."""
    moving = fact.where(F.col("trip_duration_minutes") > 0)
    labelled = label_zones(moving, zones, "pickup_location_id", {"Borough": "pickup_borough"}).select(
        "pickup_borough",
        F.hour("pickup_datetime").cast("int").alias("pickup_hour"),
        (F.col("trip_distance") / (F.col("trip_duration_minutes") / F.lit(60.0))).alias("speed_mph"),
    )
    keys = ["pickup_borough", "pickup_hour"]
    summary = labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("speed_mph").alias("__avg")
    )
    medians = exact_median(labelled, keys, F.col("speed_mph"), "__median")
    return null_safe_join(summary, medians, keys, "left").select(
        *keys,
        "trips",
        round_column("__avg", 2).alias("avg_speed_mph"),
        round_column("__median", 2).alias("median_speed_mph"),
    )


def fare_per_mile_outliers(fact: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Per month: trips whose fare per mile is far from the month's median.

    Uses the median and the median absolute deviation (MAD); a row is an
    outlier when its distance from the median exceeds ``threshold`` MADs. Both
    medians are exact; the per-month medians (one row per month) are stored
    and broadcast back to the trips, so no month's trips share one task.
    """
    keys = ["trip_year", "trip_month"]
    rated = fact.where((F.col("trip_distance") >= 0.5) & (F.col("fare_amount") > 0)).select(
        *keys, (F.col("fare_amount") / F.col("trip_distance")).alias("rate")
    )
    med = exact_median(rated, keys, F.col("rate"), "med_rate")
    deviations = null_safe_join(rated, med, keys, broadcast_right=True).withColumn(
        "__dev", F.abs(F.col("rate") - F.col("med_rate"))
    )
    mad = exact_median(deviations, keys, F.col("__dev"), "mad_rate")
    scored = null_safe_join(deviations, mad, keys, broadcast_right=True)
    summary = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.first("med_rate").alias("med_rate"),
        F.first("mad_rate").alias("mad_rate"),
        F.count_if(F.col("__dev") > F.lit(threshold) * F.col("mad_rate")).alias("outliers"),
    )
    return summary.select(*keys, "trips", "med_rate", "mad_rate", "outliers")


def zone_pair_medians(fact: DataFrame) -> DataFrame:
    """Per month and pickup-dropoff zone pair: trips and exact median miles and minutes.

    Typical distance and duration of each route, a base for checking route
    pricing; both medians are exact (mean of the two middle values for an even
    count) and computed without gathering a route in one task.
    """
    keys = ["trip_year", "trip_month", "pickup_location_id", "dropoff_location_id"]
    counts = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"))
    miles = exact_median(fact, keys, F.col("trip_distance"), "median_distance_miles")
    minutes = exact_median(fact, keys, F.col("trip_duration_minutes"), "median_trip_minutes")
    return null_safe_join(null_safe_join(counts, miles, keys, "left"), minutes, keys, "left").select(
        *keys, "trips", "median_distance_miles", "median_trip_minutes"
    )
