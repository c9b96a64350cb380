"""Runnable queries over a folder of raw tables.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds
``yellow_trips.parquet``, ``green_trips.parquet`` and ``taxi_zones.parquet``,
and returns a DataFrame. Reports build the layers lazily from the raw scan
(see ``layers``); jobs that must store layers write under a fresh folder of
the cluster's shared checkpoint location and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import (
    distribution,
    estimates,
    features,
    gold,
    pooling,
    profiling,
    quality,
    reports,
    silver,
    standing,
    timeline,
)
from tripyard.plans import jobs, layers
from tripyard.session import pin_utc
from tripyard.sources import storage, warehouse
from tripyard.sources.workspace import join_path, new_run_folder, new_run_name

# ---------------------------------------------------------------- Gold model


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: trips, passengers, distance, fares, tips, gross and averages per
    pickup year, month and vendor name."""
    return gold.monthly_revenue(layers.fact_trips(spark, data_dir))


def revenue_report_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly revenue report in published order, with its rank."""
    return gold.ranked_revenue(monthly_revenue(spark, data_dir))


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging model: seventeen typed columns plus the trip key."""
    return layers.staging_trips(spark, data_dir)


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact table, stored as a table (replaced in full) and read back."""
    pin_utc(spark)
    root = new_run_folder(spark, "fact")
    staging = layers.staging_trips(spark, data_dir)
    fact = gold.fct_trips(staging, gold.dim_vendors(spark), gold.dim_payment_types(spark))
    return storage.publish_table(fact, "fct_trips", join_path(root, "fct_trips"), jobs.FACT_PARTITIONS, database=new_run_name("facts"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five data-quality checks over the Gold model of the yellow trips."""
    return _checked(layers.fact_trips(spark, data_dir))


def _checked(fact: DataFrame) -> DataFrame:
    return quality.declared_report(quality.monthly_failures(fact), gold.monthly_revenue(fact))


def fleet_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five data-quality checks on the Gold model of each fleet, yellow and green.

    Both fleets go through the same Silver, staging and fact rules; the report
    has one row per fleet and check.
    """
    yellow, green = (
        _checked(layers.fact_trips(spark, data_dir, table)).select(F.lit(fleet).alias("fleet"), "*")
        for fleet, table in (("yellow", layers.YELLOW), ("green", layers.GREEN))
    )
    return yellow.unionByName(green)


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact trips per vendor or payment code without a lookup entry."""
    return reports.unlisted_codes(layers.fact_trips(spark, data_dir))


# ---------------------------------------------------------------- Jobs


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land yellow trips as Bronze and Silver; return the stored Silver."""
    root = new_run_folder(spark, "silver")
    paths = jobs.layer_paths(root)
    return jobs.build_silver(spark, layers.table_path(data_dir, layers.YELLOW), paths["bronze"], paths["silver"]).silver


def green_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same landing on green trips (``lpep_`` times, double codes)."""
    root = new_run_folder(spark, "green-silver")
    paths = jobs.layer_paths(root)
    return jobs.build_silver(spark, layers.table_path(data_dir, layers.GREEN), paths["bronze"], paths["silver"]).silver


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips landed unchanged as Bronze with lineage; the stored Bronze."""
    pin_utc(spark)
    root = new_run_folder(spark, "bronze")
    raw = layers.raw_trips(spark, data_dir)
    path = join_path(root, "bronze")
    storage.write_bronze(storage.tag_lineage(raw), path)
    return storage.read_bronze(spark, path)


def silver_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Silver partitions after a yellow load, with their trip counts."""
    result = jobs.build_silver(
        spark,
        layers.table_path(data_dir, layers.YELLOW),
        *[jobs.layer_paths(new_run_folder(spark, "partitions"))[k] for k in ("bronze", "silver")],
    )
    return storage.partition_counts(spark, result.silver_path, result.silver.schema)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold built from stored Silver; returns the stored monthly revenue mart."""
    root = new_run_folder(spark, "gold")
    paths = jobs.layer_paths(root)
    result = jobs.build_silver(spark, layers.table_path(data_dir, layers.YELLOW), paths["bronze"], paths["silver"])
    trips = storage.read_silver(spark, paths["silver"], result.silver.schema)
    return jobs.build_gold(spark, trips, paths["gold"])["mart_monthly_revenue"]


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every layer from raw yellow trips and return the check report.

    The refresh job raises ``QualityCheckFailed`` after Gold is published when
    a check fails (the command line then exits non-zero); as a query, the
    report that failure carries is returned.
    """
    root = new_run_folder(spark, "refresh")
    try:
        return jobs.refresh(spark, layers.table_path(data_dir, layers.YELLOW), root)
    except quality.QualityCheckFailed as failure:
        return spark.createDataFrame(failure.report_rows, quality.REPORT_SCHEMA)


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw column feeds each required field, for yellow and green files."""
    rows = []
    for table in (layers.YELLOW, layers.GREEN):
        columns = layers.raw_trips(spark, data_dir, table).columns
        for source in silver.resolve_sources(columns):
            rows.append((table, source.field, source.column, source.column is not None))
    return spark.createDataFrame(
        rows, "source_table string, field string, source_column string, present boolean"
    )


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yellow rows the Silver filters drop, stored next to Silver, with reasons."""
    paths = jobs.layer_paths(new_run_folder(spark, "rejects"))
    jobs.build_silver(
        spark,
        layers.table_path(data_dir, layers.YELLOW),
        paths["bronze"],
        paths["silver"],
        rejects_path=paths["silver_rejects"],
    )
    return spark.read.parquet(paths["silver_rejects"])


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each Silver filter in turn."""
    return silver.cleaning_funnel(layers.raw_trips(spark, data_dir))


# ---------------------------------------------------------------- Raw checks


def repeated_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yellow records submitted more than once, with their copies."""
    return profiling.repeated_rows(layers.raw_trips(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, non-NULL and distinct counts of every raw yellow column."""
    return profiling.column_profile(layers.raw_trips(spark, data_dir))


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip zone ids missing from the zone table or pointing at catch-alls."""
    return profiling.zone_reference_check(layers.raw_trips(spark, data_dir), layers.zones(spark, data_dir))


def vendor_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each vendor's raw records per month that Silver rejects."""
    return profiling.vendor_reject_rates(layers.raw_trips(spark, data_dir))


# ---------------------------------------------------------------- Silver checks


def amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips per month whose total differs from the sum of its parts."""
    return profiling.amount_mismatch(layers.silver_trips(spark, data_dir))


def outlier_trip_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible Silver trips per month."""
    return profiling.outlier_trip_flags(layers.silver_trips(spark, data_dir))


def surcharge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass-through surcharge and fee totals per month."""
    return profiling.surcharge_totals(layers.silver_trips(spark, data_dir))


# ---------------------------------------------------------------- Reports


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, gross revenue and tips per pickup date and vendor name."""
    return reports.daily_revenue(layers.fact_trips(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean minutes and mean miles per pickup weekday and hour."""
    return reports.hourly_demand(layers.fact_trips(spark, data_dir))


def zone_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and gross revenue per pickup zone, with zone name and borough."""
    return reports.zone_monthly_revenue(layers.fact_trips(spark, data_dir), layers.zones(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, gross revenue and mean distance per borough pair."""
    return reports.borough_flows(layers.fact_trips(spark, data_dir), layers.zones(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each month."""
    return reports.top_pickup_zones(layers.fact_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest pickup-to-dropoff routes of each month."""
    return reports.top_routes(layers.fact_trips(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's trips and gross revenue per payment description, with trip shares."""
    return reports.payment_mix(layers.fact_trips(spark, data_dir))


def airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips from and to each airport zone, fares and flat-rate trips."""
    return reports.airport_trips(layers.staging_trips(spark, data_dir))


def rate_code_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, gross revenue and mean fare per month and rate code."""
    return reports.rate_code_revenue(layers.staging_trips(spark, data_dir))


def card_tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-trip tip rate and tipped share per month and vendor."""
    return reports.card_tip_rates(layers.fact_trips(spark, data_dir))


def distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares, minutes and fare per mile per trip distance band."""
    return reports.distance_bands(layers.fact_trips(spark, data_dir))


def fleet_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow and green pickups per zone and month, with the green share."""
    return reports.fleet_zone_share(
        layers.fact_trips(spark, data_dir, layers.YELLOW), layers.fact_trips(spark, data_dir, layers.GREEN)
    )


def fleet_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per vendor for the yellow and green fleets."""
    return reports.fleet_monthly_revenue(
        {
            "yellow": layers.fact_trips(spark, data_dir, layers.YELLOW),
            "green": layers.fact_trips(spark, data_dir, layers.GREEN),
        }
    )


def vendor_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's gross revenue against the previous calendar month."""
    return reports.vendor_month_over_month(monthly_revenue(spark, data_dir))


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and gross revenue with trailing seven-day means."""
    return timeline.daily_moving_average(layers.fact_trips(spark, data_dir))


def running_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date gross revenue per vendor, day by day."""
    return timeline.running_monthly_revenue(layers.fact_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date, the most trips in progress at once and when first."""
    return timeline.peak_concurrent_trips(layers.fact_trips(spark, data_dir))


def pooled_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, the rides saved if pairs on one route within five minutes shared a cab."""
    return pooling.pooled_ride_potential(layers.fact_trips(spark, data_dir))


def fare_median_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median fare per pickup zone and month."""
    return distribution.fare_median_by_zone(layers.fact_trips(spark, data_dir))


def zone_hour_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median speed per pickup borough and hour."""
    return distribution.zone_hour_speeds(layers.fact_trips(spark, data_dir), layers.zones(spark, data_dir))


def fare_per_mile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, fare-per-mile outliers by median absolute deviation."""
    return distribution.fare_per_mile_outliers(layers.fact_trips(spark, data_dir))


def zone_pair_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median miles and minutes per pickup-dropoff zone pair and month."""
    return distribution.zone_pair_medians(layers.fact_trips(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, estimated 50th, 90th and 99th percentile minutes."""
    return estimates.approx_duration_percentiles(layers.fact_trips(spark, data_dir))


def approx_distinct_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the row count and an estimate of distinct trip keys."""
    return estimates.approx_distinct_trip_ids(layers.fact_trips(spark, data_dir))


def approx_zone_fare_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, the row count and an estimated median fare."""
    return estimates.approx_zone_fare_median(layers.fact_trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of fact trips with weights of 100."""
    return estimates.stratified_sample(layers.fact_trips(spark, data_dir))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Silver trip with the demand and travel times that were known at its pickup."""
    return features.trip_features(layers.silver_trips(spark, data_dir))


def zone_cab_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cabs must stand in each zone at midnight, for every day."""
    return standing.zone_cab_shortfall(layers.fact_trips(spark, data_dir))
