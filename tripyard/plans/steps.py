"""Each building block of the pipeline as a runnable query over the raw tables.

These expose one operator at a time -- a scan, a sink, a conversion, a filter,
a derived column, a join, a check -- applied to the whole yellow trip table,
so each step can be inspected and timed on its own. Every function takes
``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.trips import (
    calendar_month,
    calendar_year,
    duration_minutes,
    duration_seconds,
    percentage_of,
    surrogate_key,
)
from tripyard.operators import gold, quality, silver
from tripyard.plans import layers
from tripyard.sources import storage
from tripyard.sources.workspace import join_path, new_run_folder, new_run_name

# A fixed ingestion instant, so the tagged rows are reproducible.
FIXED_INGESTION = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.standardize(layers.raw_trips(spark, data_dir))


def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yellow trips read with the schema stored in the file."""
    return storage.read_raw(spark, layers.table_path(data_dir, layers.YELLOW))


def lineage_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a fixed ingestion time and the base name of their file."""
    tagged = storage.tag_lineage(layers.raw_trips(spark, data_dir), FIXED_INGESTION)
    return tagged.withColumn(storage.SOURCE_PATH, F.element_at(F.split(storage.SOURCE_PATH, "/"), -1))


def bronze_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged raw rows written as Bronze (replacing it) and read back."""
    path = join_path(new_run_folder(spark, "bronze-sink"), "bronze")
    storage.write_bronze(storage.tag_lineage(layers.raw_trips(spark, data_dir), FIXED_INGESTION), path)
    return storage.read_bronze(spark, path)


def silver_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows written as year/month folders (replacing them) and read back."""
    cleaned = silver.clean_trips(storage.tag_lineage(layers.raw_trips(spark, data_dir), FIXED_INGESTION))
    path = join_path(new_run_folder(spark, "silver-sink"), "silver")
    storage.write_silver(cleaned, path)
    return storage.read_silver(spark, path, cleaned.schema).select(*cleaned.columns)


def silver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Silver read back with ``year`` and ``month`` taken from the folders."""
    cleaned = silver.clean_trips(storage.tag_lineage(layers.raw_trips(spark, data_dir), FIXED_INGESTION))
    path = join_path(new_run_folder(spark, "silver-scan"), "silver")
    storage.write_silver(cleaned, path)
    return storage.read_silver(spark, path).select("year", "month", "pickup_datetime", "total_amount")


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging model published as a view and read through its name."""
    return storage.publish_view(layers.staging_trips(spark, data_dir), "stg_nyc_trips")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly revenue mart stored as a table and read through its name."""
    path = join_path(new_run_folder(spark, "table"), "mart_monthly_revenue")
    return storage.publish_table(
        gold.monthly_revenue(layers.fact_trips(spark, data_dir)), "mart_monthly_revenue", path,
        database=new_run_name("mart"),
    )


def resolve_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff times of yellow and green files, as each resolves them."""
    parts = []
    for variant, table in (("yellow", layers.YELLOW), ("green", layers.GREEN)):
        raw = layers.raw_trips(spark, data_dir, table)
        pickup, dropoff = silver.resolve_time_columns(raw)
        parts.append(
            raw.select(
                F.lit(variant).alias("variant"),
                F.col(pickup).alias("pickup_datetime"),
                F.col(dropoff).alias("dropoff_datetime"),
            )
        )
    return parts[0].unionByName(parts[1])


def standardize_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the thirteen fields converted (no defaults, no filters)."""
    return _standardized(spark, data_dir)


def default_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted rows with a missing passenger count set to 1."""
    return silver.fill_defaults(_standardized(spark, data_dir))


def filter_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted rows that have both a pickup and a dropoff time."""
    return silver.require_present(_standardized(spark, data_dir), ["pickup_datetime", "dropoff_datetime"])


def filter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted rows with a positive distance."""
    return silver.require_positive(_standardized(spark, data_dir), ["trip_distance"])


def filter_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted rows whose fare and total are not negative."""
    return silver.require_non_negative(_standardized(spark, data_dir), ["fare_amount", "total_amount"])


def filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted rows whose duration in whole seconds is positive."""
    return silver.require_positive(silver.with_duration_seconds(_standardized(spark, data_dir)),
                                   ["trip_duration_seconds"])


def duration_seconds_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each converted row's duration, each end cut to whole epoch seconds."""
    df = _standardized(spark, data_dir)
    return df.select(
        "pickup_datetime",
        "dropoff_datetime",
        duration_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias("trip_duration_seconds"),
    )


def duration_minutes_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each converted row's duration in minutes, rounded to 2 places."""
    df = duration_seconds_step(spark, data_dir)
    return df.withColumn("trip_duration_minutes", duration_minutes(F.col("trip_duration_seconds")))


def tip_percentage_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each converted row's tip as a percentage of a positive fare (else 0.0)."""
    df = _standardized(spark, data_dir)
    return df.select(
        "tip_amount", "fare_amount", percentage_of(F.col("tip_amount"), F.col("fare_amount")).alias("tip_percentage")
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each converted row's pickup year and month."""
    df = _standardized(spark, data_dir)
    return df.select(
        "pickup_datetime",
        calendar_year(F.col("pickup_datetime")).alias("year"),
        calendar_month(F.col("pickup_datetime")).alias("month"),
    )


def surrogate_key_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Silver row's trip key with the three parts it hashes."""
    df = layers.silver_trips(spark, data_dir)
    return df.select(
        surrogate_key(
            F.col("vendor_id"), F.col("pickup_datetime").cast("timestamp_ntz"), F.col("pickup_location_id")
        ).alias("trip_id"),
        "vendor_id",
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        "pickup_location_id",
    )


def staging_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver narrowed to the key and seventeen typed columns (no guard)."""
    return gold.project_staging(layers.silver_trips(spark, data_dir))


def staging_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging guard applied to enriched rows that skipped the Silver filters.

    On Silver it removes nothing; here it removes only bad distances and totals.
    """
    unfiltered = silver.enrich(silver.with_duration_seconds(silver.fill_defaults(_standardized(spark, data_dir))))
    return gold.guard_staging(gold.project_staging(unfiltered))


def join_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with their vendor name (NULL for unlisted codes)."""
    return gold.lookup(layers.staging_trips(spark, data_dir), gold.dim_vendors(spark), "vendor_id")


def join_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with their payment description (NULL for unlisted codes)."""
    return gold.lookup(layers.staging_trips(spark, data_dir), gold.dim_payment_types(spark), "payment_type_id")


def revenue_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly revenue mart in published order."""
    return gold.order_revenue(gold.monthly_revenue(layers.fact_trips(spark, data_dir)))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows failing a not-NULL check on the vendor name."""
    return quality.null_violations(layers.fact_trips(spark, data_dir), "vendor_name")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys failing the uniqueness check, with their counts."""
    return quality.duplicate_keys(layers.fact_trips(spark, data_dir), "trip_id")
