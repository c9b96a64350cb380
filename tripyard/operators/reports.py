"""Reports over the Gold fact table (or the staging model).

Every report is a grouped aggregate whose partial step runs before the
shuffle, so what crosses the network is one buffer per group and task, not
trips. Zone and borough labels come from the zone table by a checked
broadcast join; rankings run windows over already aggregated rows, whose count
is bounded by the zone domain, not by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.aggregates import agg, mean, rows, summarize, total
from tripyard.functions.rounding import ratio, round_column
from tripyard.operators.gold import monthly_revenue
from tripyard.operators.lookups import label_zones

AIRPORT_ZONES = (1, 132, 138)
FLAT_RATE_CODE = 2


def pickup_date(col: str = "pickup_datetime"):
    return F.to_date(F.col(col))


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Trips, gross revenue and tips per pickup calendar date and vendor name."""
    return summarize(
        fact.withColumn("pickup_date", pickup_date()),
        ["pickup_date", "vendor_name"],
        [
            rows("trips"),
            total("gross_revenue", F.col("total_amount")),
            total("total_tips", F.col("tip_amount")),
        ],
    )


def hourly_demand(fact: DataFrame) -> DataFrame:
    """Trips, mean duration and mean distance per weekday (1 = Monday) and hour."""
    keyed = fact.withColumns(
        {
            "day_of_week": (F.weekday(F.col("pickup_datetime")) + 1).cast("int"),
            "pickup_hour": F.hour(F.col("pickup_datetime")).cast("int"),
        }
    )
    return summarize(
        keyed,
        ["day_of_week", "pickup_hour"],
        [
            rows("trips"),
            mean("avg_trip_duration_minutes", F.col("trip_duration_minutes")),
            mean("avg_distance_miles", F.col("trip_distance")),
        ],
    )


def zone_monthly_revenue(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips and gross revenue per pickup zone, with zone name and borough.

    Aggregates first and labels the (small) result, so the join never sees trips.
    """
    monthly = summarize(
        fact,
        ["trip_year", "trip_month", "pickup_location_id"],
        [rows("trips"), total("gross_revenue", F.col("total_amount"))],
    )
    labelled = label_zones(monthly, zones, "pickup_location_id", {"Zone": "zone_name", "Borough": "borough"})
    return labelled.select(
        "trip_year", "trip_month", "pickup_location_id", "zone_name", "borough", "trips", "gross_revenue"
    )


def borough_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly origin-destination matrix between boroughs.

    Each trip is labelled with both boroughs through a broadcast lookup (no
    shuffle of trips), then one aggregate runs per borough pair.
    """
    labelled = label_zones(fact, zones, "pickup_location_id", {"Borough": "pickup_borough"})
    labelled = label_zones(labelled, zones, "dropoff_location_id", {"Borough": "dropoff_borough"})
    return summarize(
        labelled,
        ["trip_year", "trip_month", "pickup_borough", "dropoff_borough"],
        [
            rows("trips"),
            total("gross_revenue", F.col("total_amount")),
            mean("avg_distance_miles", F.col("trip_distance")),
        ],
    )


def top_pickup_zones(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones of each month, ranked by trips then zone id."""
    per_zone = summarize(
        fact,
        ["trip_year", "trip_month", "pickup_location_id"],
        [rows("trips"), total("gross_revenue", F.col("total_amount"))],
    )
    order = Window.partitionBy("trip_year", "trip_month").orderBy(
        F.col("trips").desc(), F.col("pickup_location_id").asc_nulls_last()
    )
    return (
        per_zone.withColumn("zone_rank", F.row_number().over(order).cast("int"))
        .where(F.col("zone_rank") <= k)
        .select("trip_year", "trip_month", "zone_rank", "pickup_location_id", "trips", "gross_revenue")
    )


def top_routes(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest pickup-to-dropoff routes of each month."""
    per_route = summarize(
        fact,
        ["trip_year", "trip_month", "pickup_location_id", "dropoff_location_id"],
        [rows("trips"), mean("avg_trip_duration_minutes", F.col("trip_duration_minutes"))],
    )
    order = Window.partitionBy("trip_year", "trip_month").orderBy(
        F.col("trips").desc(),
        F.col("pickup_location_id").asc_nulls_last(),
        F.col("dropoff_location_id").asc_nulls_last(),
    )
    return (
        per_route.withColumn("route_rank", F.row_number().over(order).cast("int"))
        .where(F.col("route_rank") <= k)
        .select(
            "trip_year",
            "trip_month",
            "route_rank",
            "pickup_location_id",
            "dropoff_location_id",
            "trips",
            "avg_trip_duration_minutes",
        )
    )


def payment_mix(fact: DataFrame) -> DataFrame:
    """Each month's split of trips and gross revenue by payment description."""
    per_payment = summarize(
        fact,
        ["trip_year", "trip_month", "payment_description"],
        [rows("trips"), total("gross_revenue", F.col("total_amount"))],
    )
    month = Window.partitionBy("trip_year", "trip_month")
    return per_payment.withColumn("__month_trips", F.sum("trips").over(month)).select(
        "trip_year",
        "trip_month",
        "payment_description",
        "trips",
        ratio("trips", "__month_trips", 4).alias("trip_share"),
        "gross_revenue",
    )


def airport_trips(staging: DataFrame, airports=AIRPORT_ZONES) -> DataFrame:
    """Monthly trips from and to each airport zone, fares and flat-rate share.

    Each trip yields one row per airport end it touches (a trip between two
    airports counts for both), generated in the same pass as the scan.
    """
    ends = F.array(
        F.struct(F.col("pickup_location_id").alias("airport_zone"), F.lit("pickup").alias("direction")),
        F.struct(F.col("dropoff_location_id").alias("airport_zone"), F.lit("dropoff").alias("direction")),
    )
    listed = F.array(*[F.lit(z) for z in airports])
    touched = staging.where(
        F.col("pickup_location_id").isin(*airports) | F.col("dropoff_location_id").isin(*airports)
    ).select(
        "trip_year",
        "trip_month",
        "fare_amount",
        "rate_code_id",
        F.inline(F.filter(ends, lambda e: F.array_contains(listed, e["airport_zone"]))),
    )
    return summarize(
        touched,
        ["trip_year", "trip_month", "airport_zone", "direction"],
        [
            rows("trips"),
            total("total_fare", F.col("fare_amount")),
            agg("flat_rate_trips", F.count_if(F.col("rate_code_id") == FLAT_RATE_CODE)),
        ],
    ).withColumn("airport_zone", F.col("airport_zone").cast("int"))


def rate_code_revenue(staging: DataFrame) -> DataFrame:
    """Trips, gross revenue and mean fare per pickup month and rate code."""
    return summarize(
        staging,
        ["trip_year", "trip_month", "rate_code_id"],
        [
            rows("trips"),
            total("gross_revenue", F.col("total_amount")),
            mean("avg_fare", F.col("fare_amount")),
        ],
    )


def unlisted_codes(fact: DataFrame) -> DataFrame:
    """Trips per vendor or payment code that has no lookup entry (NULL label)."""
    candidates = F.array(
        F.struct(
            F.lit("vendor").alias("code_kind"),
            F.col("vendor_id").alias("code"),
            F.col("vendor_name").isNull().alias("unlisted"),
        ),
        F.struct(
            F.lit("payment").alias("code_kind"),
            F.col("payment_type_id").alias("code"),
            F.col("payment_description").isNull().alias("unlisted"),
        ),
    )
    flagged = (
        fact.where(F.col("vendor_name").isNull() | F.col("payment_description").isNull())
        .select(F.inline(F.filter(candidates, lambda c: c["unlisted"])))
    )
    return flagged.groupBy("code_kind", "code").agg(F.count(F.lit(1)).alias("trips"))


def card_tip_rates(fact: DataFrame) -> DataFrame:
    """Card-trip tipping per month and vendor: tip rate and share of tipped trips.

    The tip rate is the exact tip total over the exact fare total of rows whose
    tip is known.
    """
    card = fact.where((F.col("payment_type_id") == 1) & (F.col("fare_amount") > 0))
    summary = summarize(
        card,
        ["trip_year", "trip_month", "vendor_name"],
        [
            rows("trips"),
            total("__tips", F.col("tip_amount"), None),
            total("__fares", F.when(F.col("tip_amount").isNotNull(), F.col("fare_amount")), None),
            agg("__tipped", F.count_if(F.col("tip_amount") > 0)),
        ],
    )
    return summary.select(
        "trip_year",
        "trip_month",
        "vendor_name",
        "trips",
        ratio("__tips", "__fares", 4).alias("tip_rate"),
        ratio("__tipped", "trips", 4).alias("tipped_share"),
    )


DISTANCE_BANDS = (("0-1", 1.0), ("1-2", 2.0), ("2-5", 5.0), ("5-10", 10.0), ("10-20", 20.0))


def distance_band(distance):
    """Band label: upper bounds inclusive; above 20 miles (and NaN) is '20+'."""
    band = None
    for label, upper in DISTANCE_BANDS:
        cond = distance <= F.lit(upper)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return band.when(distance.isNotNull(), F.lit("20+"))


def distance_bands(fact: DataFrame) -> DataFrame:
    """Fares and durations per distance band, with the fare per mile."""
    summary = summarize(
        fact.withColumn("band", distance_band(F.col("trip_distance"))),
        ["band"],
        [
            rows("trips"),
            mean("avg_fare", F.col("fare_amount")),
            mean("avg_minutes", F.col("trip_duration_minutes")),
            total("__fare", F.col("fare_amount"), None),
            total("__miles", F.col("trip_distance"), None),
        ],
    )
    return summary.select(
        "band", "trips", "avg_fare", "avg_minutes", ratio("__fare", "__miles", 4).alias("fare_per_mile")
    )


def fleet_zone_share(yellow_fact: DataFrame, green_fact: DataFrame) -> DataFrame:
    """Yellow and green pickups per zone and month, with the green share.

    Both fleets are tagged and unioned, so one aggregate (one shuffle) counts
    both instead of two aggregates and a full outer join.
    """
    keys = ["trip_year", "trip_month", "pickup_location_id"]
    both = yellow_fact.select(*keys, F.lit(False).alias("green")).unionByName(
        green_fact.select(*keys, F.lit(True).alias("green"))
    )
    counts = both.groupBy(*keys).agg(
        F.count_if(~F.col("green")).alias("yellow_trips"),
        F.count_if(F.col("green")).alias("green_trips"),
    )
    return counts.withColumn(
        "green_share", ratio("green_trips", "yellow_trips + green_trips", 4)
    )


def fleet_monthly_revenue(fleets: dict[str, DataFrame]) -> DataFrame:
    """Monthly revenue per vendor for several fleets, one aggregate for all."""
    tagged = None
    for name, fact in fleets.items():
        part = fact.withColumn("fleet", F.lit(name))
        tagged = part if tagged is None else tagged.unionByName(part)
    return monthly_revenue(tagged, leading_keys=["fleet"])


def vendor_month_over_month(mart: DataFrame) -> DataFrame:
    """Each vendor's monthly gross revenue against the previous calendar month.

    The mart holds one row per month and vendor, so the self-join on the
    previous month (NULL vendor names matching) runs over a small relation.
    """
    cur = mart.select(
        "trip_year",
        "trip_month",
        "vendor_name",
        "gross_revenue",
        (F.col("trip_year") * 12 + F.col("trip_month") - 1).alias("__m"),
    )
    prev = mart.select(
        F.col("vendor_name").alias("__pv"),
        F.col("gross_revenue").alias("prev_gross_revenue"),
        (F.col("trip_year") * 12 + F.col("trip_month")).alias("__pm"),
    )
    joined = cur.join(
        prev,
        (F.col("__m") == F.col("__pm")) & F.col("vendor_name").eqNullSafe(F.col("__pv")),
        "left",
    )
    with_change = joined.withColumn("__change", F.col("gross_revenue") - F.col("prev_gross_revenue")).withColumn(
        "change", round_column("__change", 2)
    )
    with_pct = with_change.withColumn(
        "__pct",
        F.when(F.col("prev_gross_revenue") != 0, F.col("change") / F.col("prev_gross_revenue") * F.lit(100.0)),
    )
    return with_pct.select(
        "trip_year",
        "trip_month",
        "vendor_name",
        "gross_revenue",
        "prev_gross_revenue",
        "change",
        round_column("__pct", 2).alias("change_pct"),
    )
