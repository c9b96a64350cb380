"""Checks and profiles of raw records and Silver rows.

Raw records have no key, so repeats are found by grouping on every column
(-0.0 folded into 0.0 and NULL equal to NULL); partial aggregation collapses
copies inside each task before anything is shuffled. Column profiles run one
single-column aggregate per column, so each branch scans exactly one Parquet
column and its distinct count is a two-phase aggregate rather than a 19-fold
row expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tripyard.functions.aggregates import agg, rows, summarize, total
from tripyard.functions.rounding import ratio, round_column
from tripyard.functions.trips import normalized_zero
from tripyard.operators.lookups import bounded
from tripyard.operators.silver import raw_tests, require_fields

SURCHARGES = (
    ("extra_total", "extra"),
    ("improvement_total", "improvement_surcharge"),
    ("congestion_total", "congestion_surcharge"),
    ("airport_fee_total", "airport_fee"),
)

# Components that make up a trip's total amount.
TOTAL_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def _normalized(df: DataFrame, column: str):
    dtype = df.schema[column].dataType
    col = F.col(column)
    return normalized_zero(col) if isinstance(dtype, (DoubleType, FloatType)) else col


def repeated_rows(raw: DataFrame, count_name: str = "copies") -> DataFrame:
    """Groups of identical raw rows with at least two members, and their size."""
    keyed = raw.select(*[_normalized(raw, c).alias(c) for c in raw.columns])
    return (
        keyed.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """NULL, non-NULL and exact distinct counts for every column, in file order."""
    parts = []
    for position, column in enumerate(raw.columns, start=1):
        value = _normalized(raw, column)
        parts.append(
            raw.select(value.alias("__v")).agg(
                F.lit(column).alias("column_name"),
                F.lit(position).cast("int").alias("column_position"),
                (F.count(F.lit(1)) - F.count("__v")).cast("bigint").alias("null_count"),
                F.count("__v").cast("bigint").alias("non_null_count"),
                F.count_distinct("__v").cast("bigint").alias("distinct_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zone_reference_check(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip zone ids that are NULL, unknown to the zone table or point at an
    unknown or out-of-area zone (Borough NULL or 'Unknown'), per role.

    Trips are first counted per (role, id) -- a few hundred rows -- and only
    that summary is joined with the zone table.
    """
    ends = F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").cast("bigint").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").cast("bigint").alias("location_id")),
    )
    per_id = raw.select(F.inline(ends)).groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    lookup = bounded(
        zones.select(
            F.col("LocationID").cast("bigint").alias("__zone"),
            F.col("Borough").alias("__borough"),
            F.lit(True).alias("__found"),
        )
    )
    joined = per_id.join(lookup, per_id["location_id"] == lookup["__zone"], "left")
    in_lookup = F.coalesce(F.col("__found"), F.lit(False))
    suspicious = (
        F.col("location_id").isNull()
        | ~in_lookup
        | F.col("__borough").isNull()
        | (F.col("__borough") == F.lit("Unknown"))
    )
    return joined.where(suspicious).select("role", "location_id", in_lookup.alias("in_lookup"), "trips")


def vendor_reject_rates(raw: DataFrame) -> DataFrame:
    """Share of each vendor's raw records per pickup month that Silver rejects."""
    sources = require_fields(raw)
    pickup = F.col(sources["pickup_datetime"]).try_cast("timestamp")
    passed = None
    for _step, _label, ok in raw_tests(raw):
        passed = ok if passed is None else passed & ok
    keyed = raw.select(
        F.col("VendorID"),
        F.year(pickup).alias("year"),
        F.month(pickup).alias("month"),
        passed.alias("__kept"),
    )
    counts = keyed.groupBy("VendorID", "year", "month").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(~F.col("__kept")).alias("rejected")
    )
    return counts.withColumn("reject_rate", ratio("rejected", "raw_rows", 4))


def amount_mismatch(silver: DataFrame, tolerance: str = "0.005") -> DataFrame:
    """Per month, Silver trips whose total differs from the sum of its parts.

    The difference is computed exactly in decimal (a NULL part counts as 0);
    only the mismatched rows' absolute differences are summed.
    """
    present = [c for c in TOTAL_COMPONENTS if c in silver.columns]

    def dec(c):
        return F.coalesce(F.col(c).try_cast("decimal(20,6)"), F.lit(0).cast("decimal(20,6)"))

    parts = dec(present[0])
    for c in present[1:]:
        parts = parts + dec(c)
    diff = F.abs(F.col("total_amount").try_cast("decimal(20,6)") - parts)
    flagged = silver.select("year", "month", diff.alias("__diff")).withColumn(
        "__bad", F.col("__diff") > F.lit(tolerance).cast("decimal(20,6)")
    )
    summary = flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("__bad")).alias("mismatched"),
        F.sum(F.when(F.col("__bad"), F.col("__diff"))).alias("__amount"),
    )
    return summary.withColumn("__amount", F.coalesce(F.col("__amount").cast("double"), F.lit(0.0))).select(
        "year",
        "month",
        "trips",
        "mismatched",
        round_column("__amount", 2).alias("mismatch_amount"),
    )


def outlier_trip_flags(silver: DataFrame) -> DataFrame:
    """Per month, Silver trips over a day long, over 500 miles or above 100 mph."""
    long_trip = F.col("trip_duration_seconds") > 86400
    far = F.col("trip_distance") > 500
    fast = F.col("trip_distance") * F.lit(3600.0) / F.col("trip_duration_seconds") > F.lit(100.0)
    return silver.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(long_trip).alias("over_24h"),
        F.count_if(far).alias("over_500_miles"),
        F.count_if(fast).alias("over_100_mph"),
        F.count_if(long_trip | far | fast).alias("any_flag"),
    )


def surcharge_totals(silver: DataFrame) -> DataFrame:
    """Per month, exact totals of the pass-through surcharges and fees."""
    measures = [rows("trips")]
    for name, column in SURCHARGES:
        if column in silver.columns:
            measures.append(total(name, F.col(column)))
        else:
            measures.append(agg(name, F.lit(None).cast("double")))
    return summarize(silver, ["year", "month"], measures)
