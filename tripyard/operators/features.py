"""Recent demand and travel times as they were known at each trip's pickup.

An event counts from its instant until a span later, so a running total in which it is
added and later taken off is the sum over the last span. Time is cut into slices of one
span. Each starts with the events of the slice before, so it needs no other, and however
many trips a zone has, no task orders more of them than two slices hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000


def with_recent_sums(moments: DataFrame, events: DataFrame, keys: list[str], span_hours: int, sums: list[str]) -> DataFrame:
    """Add to each moment the sums over events with its keys in the ``span_hours`` before it.

    ``events`` and ``moments`` have the keys and ``at``, in microseconds. The span includes
    its start and excludes the moment. NULL keys match nothing. Sums of nothing are 0.
    """
    span = span_hours * _HOUR
    complete = reduce(Column.__and__, (F.col(key).isNotNull() for key in keys))
    at, slice_start = F.col("at"), F.col("at") - F.pmod("at", F.lit(span))
    changes = F.array(*(
        F.struct(start.alias("__slice"), when.alias("at"), F.lit(sign).alias("__sign"))
        for start, when, sign in ((slice_start, at, 1), (slice_start + span, at, 1), (slice_start + span, at + span, -1))
    ))
    changed = events.where(complete).select(*keys, *sums, F.inline(changes))
    changed = changed.select(*keys, "__slice", "at", *((F.col("__sign") * F.col(name)).alias(name) for name in sums))
    asked = moments.withColumns({"__slice": slice_start, "__asked": F.lit(True)})
    before = Window.partitionBy(*keys, "__slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    totals = {name: F.coalesce(F.sum(name).over(before), F.lit(0)) for name in sums}
    rows = asked.unionByName(changed, allowMissingColumns=True).withColumns(totals)
    return rows.where("__asked").drop("__slice", "__asked")


def trip_features(silver: DataFrame) -> DataFrame:
    """Silver trips with the demand and travel times that were known when each began."""
    pickup, dropoff = F.unix_micros("pickup_datetime"), F.unix_micros("dropoff_datetime")
    zone, to_zone = "pickup_location_id", "dropoff_location_id"
    trips = silver.select("pickup_datetime", zone, to_zone, "fare_amount", "trip_duration_minutes", pickup.alias("at"))
    visits = silver.select(F.inline(F.array(*(
        F.struct(F.col(place).alias(zone), when.alias("at"), F.lit(began).alias("zone_pickups_1h"), F.lit(1 - began).alias("zone_dropoffs_1h"))
        for place, when, began in ((zone, pickup, 1), (to_zone, dropoff, 0))
    ))))
    # Minutes have two decimals: whole hundredths add up exactly in any order.
    minutes = F.rint(F.col("trip_duration_minutes") * 100).cast("long").alias("minutes")
    rides = silver.select(zone, to_zone, dropoff.alias("at"), F.lit(1).alias("route_trips_7d"), minutes)
    known = with_recent_sums(trips, visits, [zone], 1, ["zone_pickups_1h", "zone_dropoffs_1h"])
    known = with_recent_sums(known, rides, [zone, to_zone], 168, ["route_trips_7d", "minutes"])
    counts = ("zone_pickups_1h", "zone_dropoffs_1h", "route_trips_7d")
    mean = F.when(F.col("route_trips_7d") > 0, F.col("minutes") / 100 / F.col("route_trips_7d"))
    return known.select(
        "pickup_datetime", zone, to_zone, "fare_amount", "trip_duration_minutes",
        *(F.col(name).cast("bigint").alias(name) for name in counts), mean.alias("route_minutes_7d"),
    )
