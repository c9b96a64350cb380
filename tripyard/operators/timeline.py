"""Time-series reports: moving averages, running totals and peak concurrency.

All windows run over already aggregated rows (one per day, or per instant
within an hour), never over trips, so a window partition's size is bounded by
the calendar and the clock resolution rather than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.rounding import exact_parts, exact_total_from_parts, part_names, round_column
from tripyard.sources.workspace import shared_root


def _summed(name: str, window, into: str) -> list[Column]:
    """The parts of an exact sum, added up over a window."""
    return [F.sum(part).over(window).alias(alias) for part, alias in zip(part_names(name), part_names(into))]


def daily_moving_average(fact: DataFrame, days: int = 7) -> DataFrame:
    """Trips and gross revenue per pickup date with trailing ``days``-day means.

    A day without trips counts as zero: the window is a range over the day
    number, so absent days contribute nothing and the divisor stays ``days``.
    """
    daily = (
        fact.withColumn("pickup_date", F.to_date("pickup_datetime"))
        .groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"), *exact_parts("gross", F.col("total_amount")))
        .withColumn("__day", F.unix_date("pickup_date"))
    )
    trailing = Window.orderBy("__day").rangeBetween(-(days - 1), 0)
    windowed = daily.select(
        "pickup_date",
        "trips",
        exact_total_from_parts("gross").alias("__g"),
        (F.sum("trips").over(trailing) / F.lit(float(days))).alias("__t7"),
        *_summed("gross", trailing, "trailing"),
    ).withColumn("__g7", exact_total_from_parts("trailing") / F.lit(float(days)))
    return windowed.select(
        "pickup_date",
        "trips",
        round_column("__g", 2).alias("gross_revenue"),
        round_column("__t7", 2).alias("trips_7d_avg"),
        round_column("__g7", 2).alias("gross_7d_avg"),
    )


def running_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Month-to-date gross revenue per vendor, day by day within each month.

    The parts of the daily exact totals are summed cumulatively within each
    (month, vendor), at most 31 rows per window partition, so the last day agrees
    with the monthly report on any amounts, NaN included.
    """
    keys = ["trip_year", "trip_month", "vendor_name"]
    daily = (
        fact.withColumn("pickup_date", F.to_date("pickup_datetime"))
        .groupBy(*keys, "pickup_date")
        .agg(*exact_parts("gross", F.col("total_amount")))
    )
    to_date = Window.partitionBy(*keys).orderBy("pickup_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed = daily.select(
        *keys,
        "pickup_date",
        exact_total_from_parts("gross").alias("__d"),
        *_summed("gross", to_date, "to_date"),
    ).withColumn("__mtd", exact_total_from_parts("to_date"))
    return windowed.select(
        *keys,
        "pickup_date",
        round_column("__d", 2).alias("daily_gross"),
        round_column("__mtd", 2).alias("month_to_date_gross"),
    )


def peak_concurrent_trips(fact: DataFrame) -> DataFrame:
    """Per pickup date, the most trips in progress at one instant and when first.

    A trip is in progress over ``[pickup, dropoff)``. The count changes only at
    pickups (+1), dropoffs (-1) and, for the question asked, at each date's
    start (0, so trips carried over from earlier dates count). Changes are
    summed per instant (both events of a trip come from one pass over the
    trips), a running total is built per hour from a carry-in of all earlier
    hours, and each date keeps its largest total and the earliest instant
    reaching it. No step orders raw trips; the only global window runs over
    one row per hour of the covered span.
    """
    valid = (
        F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
    )
    # one pass over the trips: a +1 event at pickup and a -1 event at dropoff;
    # "__pickups" marks the instants that are pickups (their dates are reported)
    ends = F.array(
        F.struct(
            F.col("pickup_datetime").alias("__t"),
            F.when(valid, 1).otherwise(0).alias("__delta"),
            F.lit(1).alias("__pickups"),
        ),
        F.struct(
            F.col("dropoff_datetime").alias("__t"),
            F.when(valid, -1).otherwise(0).alias("__delta"),
            F.lit(0).alias("__pickups"),
        ),
    )
    changes = (
        fact.where(F.col("pickup_datetime").isNotNull())
        .select(F.inline(ends))
        .where(F.col("__t").isNotNull())
        .groupBy("__t")
        .agg(F.sum("__delta").alias("__delta"), F.sum("__pickups").alias("__pickups"))
    )
    # Stored once, a row per instant: all that follows reads these, not the trips.
    shared_root(fact.sparkSession)
    changes = changes.checkpoint()
    starts = changes.where(F.col("__pickups") > 0).select(F.to_date("__t").alias("pickup_date")).distinct()
    day_starts = starts.select(
        F.col("pickup_date").cast("timestamp_ntz").alias("__t"), F.lit(0).alias("__delta"), F.lit(0).alias("__pickups")
    )
    per_instant = (
        changes.unionByName(day_starts)
        .groupBy("__t")
        .agg(F.sum("__delta").alias("__delta"))
        .withColumn("__hour", F.date_trunc("hour", F.col("__t")))
    )
    hourly = per_instant.groupBy("__hour").agg(F.sum("__delta").alias("__hour_delta"))
    carry = hourly.select(
        "__hour",
        (
            F.sum("__hour_delta").over(
                Window.orderBy("__hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - F.col("__hour_delta")
        ).alias("__carry"),
    )
    within = Window.partitionBy("__hour").orderBy("__t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (
        per_instant.join(carry, "__hour")
        .withColumn("__open", F.col("__carry") + F.sum("__delta").over(within))
        .withColumn("pickup_date", F.to_date("__t"))
        .join(starts, "pickup_date", "left_semi")
    )
    micros = F.unix_micros(F.col("__t").cast("timestamp"))
    best = counted.groupBy("pickup_date").agg(F.max(F.struct(F.col("__open").alias("open"), (-micros).alias("neg_t"))).alias("__best"))
    return best.select(
        "pickup_date",
        F.col("__best.open").cast("bigint").alias("peak_trips"),
        F.timestamp_micros(-F.col("__best.neg_t")).cast("timestamp_ntz").alias("peak_at"),
    )
