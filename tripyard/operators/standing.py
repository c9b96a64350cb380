"""How many cabs must stand in each zone for a day to run without empty drives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.keys import without_repeats


def zone_cab_shortfall(fact: DataFrame) -> DataFrame:
    """The fewest cabs each zone needs at midnight, so that every pickup of the date finds one.

    Trips take cabs away at pickup and bring them at dropoff, also for a pickup at the same
    instant. What a zone lacks is the most by which pickups exceed dropoffs so far. Trips
    are first added up per zone and instant, so a day's window is bounded by the clock.
    """
    trips = without_repeats(fact, ["pickup_location_id", "pickup_datetime", "dropoff_location_id", "dropoff_datetime"])
    ends = F.array(*(
        F.struct(F.col(f"{end}_location_id").alias("zone_id"), F.col(f"{end}_datetime").alias("at"), F.lit(out).alias("out"), F.lit(1 - out).alias("back"))
        for end, out in (("pickup", 1), ("dropoff", 0))
    ))
    instants = (
        trips.select(F.inline(ends)).where("zone_id is not null and at is not null")
        .groupBy("zone_id", "at").agg(F.sum("out").alias("out"), F.sum("back").alias("back"))
        .withColumn("service_date", F.to_date("at"))
    )
    so_far = Window.partitionBy("zone_id", "service_date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lacking = instants.withColumn("lacking", F.sum(F.col("out") - F.col("back")).over(so_far))
    worst = F.max("lacking")
    days = lacking.groupBy("zone_id", "service_date").agg(
        F.sum("out").alias("pickups"), F.sum("back").alias("dropoffs"), F.greatest(worst, F.lit(0)).alias("cabs_needed"),
        # Of the instants that lack most, the first.
        F.max(F.struct("lacking", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("early"))).alias("worst"),
    )
    first = F.timestamp_micros(-F.col("worst.early")).cast("timestamp_ntz")
    return days.select("zone_id", "service_date", "pickups", "dropoffs", "cabs_needed", F.when(F.col("cabs_needed") > 0, first).alias("short_at"))
