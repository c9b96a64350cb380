"""Silver to Gold: staging model, lookups, trip fact table and revenue mart.

The lookups are literal ``VALUES`` relations of a fixed size (3 and 6 rows),
so joining them is a broadcast hash join: the fact side is never shuffled and
the whole chain from Silver scan to mart stays one pipeline up to the final
aggregation's exchange, which moves only partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripyard.functions.aggregates import agg, mean, summarize, total
from tripyard.functions.trips import surrogate_key

# Vendor lookup rows: meter provider code and name.
VENDORS = (
    (1, "Creative Mobile Technologies, LLC"),
    (2, "VeriFone Inc."),
    (3, "Unknown / Other"),
)

# Payment lookup rows: payment type code and description.
PAYMENT_TYPES = (
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
)

# Staging columns after the key: (name, Silver source, type).
STAGING_COLUMNS = (
    ("vendor_id", "vendor_id", "int"),
    ("pickup_datetime", "pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "passenger_count", "int"),
    ("trip_distance", "trip_distance", "double"),
    ("rate_code_id", "rate_code_id", "int"),
    ("payment_type_id", "payment_type", "int"),
    ("fare_amount", "fare_amount", "double"),
    ("tip_amount", "tip_amount", "double"),
    ("tolls_amount", "tolls_amount", "double"),
    ("total_amount", "total_amount", "double"),
    ("pickup_location_id", "pickup_location_id", "int"),
    ("dropoff_location_id", "dropoff_location_id", "int"),
    ("trip_duration_minutes", "trip_duration_minutes", "double"),
    ("tip_percentage", "tip_percentage", "double"),
    ("trip_year", "year", "int"),
    ("trip_month", "month", "int"),
)

FACT_COLUMNS = (
    "trip_id",
    "vendor_id",
    "vendor_name",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "payment_type_id",
    "payment_description",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "trip_duration_minutes",
    "tip_percentage",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_year",
    "trip_month",
)

MART_SCHEMA = StructType(
    [
        StructField("trip_year", IntegerType()),
        StructField("trip_month", IntegerType()),
        StructField("vendor_name", StringType()),
        StructField("total_trips", LongType()),
        StructField("total_passengers", LongType()),
        StructField("total_distance_miles", DoubleType()),
        StructField("avg_distance_miles", DoubleType()),
        StructField("total_fare_revenue", DoubleType()),
        StructField("total_tips", DoubleType()),
        StructField("gross_revenue", DoubleType()),
        StructField("avg_tip_percentage", DoubleType()),
        StructField("avg_trip_duration_minutes", DoubleType()),
    ]
)

STAGING_SCHEMA = StructType(
    [StructField("trip_id", StringType())]
    + [
        StructField(
            name,
            {"int": IntegerType(), "double": DoubleType(), "timestamp_ntz": TimestampNTZType()}[t],
        )
        for name, _src, t in STAGING_COLUMNS
    ]
)


FACT_SCHEMA = StructType(
    [
        StructField(name, STAGING_SCHEMA[name].dataType if name in STAGING_SCHEMA.names else StringType())
        for name in FACT_COLUMNS
    ]
)

# What Gold reads from stored Silver. With it, an empty Silver reads as zero rows.
SILVER_INPUTS = ", ".join(
    f"{source} {'timestamp' if kind == 'timestamp_ntz' else kind}" for _name, source, kind in STAGING_COLUMNS
)


def project_staging(silver: DataFrame) -> DataFrame:
    """Narrow Silver to the key plus seventeen typed columns.

    Times become zoneless wall-clock values (the session is in UTC, so the
    wall clock is unchanged). The key hashes vendor, pickup time and pickup
    zone, in that order.
    """
    typed = [F.col(src).cast(t).alias(name) for name, src, t in STAGING_COLUMNS]
    key = surrogate_key(
        F.col("vendor_id").cast("int"),
        F.col("pickup_datetime").cast("timestamp_ntz"),
        F.col("pickup_location_id").cast("int"),
    ).alias("trip_id")
    return silver.select(key, *typed)


def guard_staging(df: DataFrame) -> DataFrame:
    """Re-check distance and total (a NULL fails); Silver already passes both."""
    return df.where((F.col("trip_distance") > F.lit(0.0)) & (F.col("total_amount") >= F.lit(0.0)))


def stage_trips(silver: DataFrame) -> DataFrame:
    """The staging model: projection, then the distance and total guard."""
    return guard_staging(project_staging(silver))


def _values(spark: SparkSession, rows: tuple, key: str, label: str) -> DataFrame:
    """A literal lookup relation (planned as a local relation Spark broadcasts)."""
    body = ", ".join(f"({code}, '{text}')" for code, text in rows)
    return spark.sql(f"SELECT CAST(col1 AS INT) AS {key}, col2 AS {label} FROM VALUES {body}")


def dim_vendors(spark: SparkSession) -> DataFrame:
    """Vendor lookup: codes 1 to 3."""
    return _values(spark, VENDORS, "vendor_id", "vendor_name")


def dim_payment_types(spark: SparkSession) -> DataFrame:
    """Payment lookup: codes 1 to 6."""
    return _values(spark, PAYMENT_TYPES, "payment_type_id", "payment_description")


def lookup(trips: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left equi-join on ``key`` against a fixed-size lookup.

    A NULL or unlisted code keeps its row with NULL labels. The lookup's size
    is fixed by its literal rows, so broadcasting it is safe at any scale.
    """
    return trips.join(F.broadcast(dim), on=key, how="left")


def fct_trips(staging: DataFrame, vendors: DataFrame, payments: DataFrame) -> DataFrame:
    """Trip fact table: staging rows with vendor name and payment description.

    One row per staging row; repeated and colliding keys are all kept, since
    dropping rows would change revenue. ``rate_code_id`` is not carried.
    """
    joined = lookup(lookup(staging, vendors, "vendor_id"), payments, "payment_type_id")
    return joined.select(*FACT_COLUMNS)


def monthly_revenue(fact: DataFrame, leading_keys: list[str] | None = None) -> DataFrame:
    """Monthly revenue mart per pickup year, month and vendor name.

    NULL and unlisted vendors share one NULL-name group per month. Sums are
    exact over decimal values and every measure is rounded by the Gold rule;
    all nine measures are computed in one partial-plus-final aggregate.
    ``leading_keys`` adds grouping columns in front (such as a fleet tag).
    """
    return summarize(
        fact,
        [*(leading_keys or []), "trip_year", "trip_month", "vendor_name"],
        [
            agg("total_trips", F.count("trip_id")),
            agg("total_passengers", F.sum(F.col("passenger_count").cast("bigint"))),
            total("total_distance_miles", F.col("trip_distance")),
            mean("avg_distance_miles", F.col("trip_distance")),
            total("total_fare_revenue", F.col("fare_amount")),
            total("total_tips", F.col("tip_amount")),
            total("gross_revenue", F.col("total_amount")),
            mean("avg_tip_percentage", F.col("tip_percentage")),
            mean("avg_trip_duration_minutes", F.col("trip_duration_minutes")),
        ],
    )


def order_revenue(mart: DataFrame) -> DataFrame:
    """Published order: newest month first, highest gross first, then vendor.

    Descending sorts put NULL last; the vendor name breaks ties (NULL last).
    """
    return mart.orderBy(
        F.col("trip_year").desc_nulls_last(),
        F.col("trip_month").desc_nulls_last(),
        F.col("gross_revenue").desc_nulls_last(),
        F.col("vendor_name").asc_nulls_last(),
    )


def ranked_revenue(mart: DataFrame) -> DataFrame:
    """The mart with ``report_rank``, its 1-based position in published order.

    The mart has one row per month and vendor name, so it is small; the global
    ordering is a range-partitioned sort and the rank is the row's position.
    """
    from pyspark.sql import Window

    order = Window.orderBy(
        F.col("trip_year").desc_nulls_last(),
        F.col("trip_month").desc_nulls_last(),
        F.col("gross_revenue").desc_nulls_last(),
        F.col("vendor_name").asc_nulls_last(),
    )
    return (
        mart.withColumn("report_rank", F.row_number().over(order).cast("int"))
        .select("report_rank", *[c for c in mart.columns])
        .orderBy("report_rank")
    )
