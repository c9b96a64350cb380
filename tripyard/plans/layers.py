"""Lazy layer plans over a folder of raw tables.

Reports do not need the layers stored: each is one lazy plan from the raw scan
through cleaning, staging and the lookups, so Catalyst prunes the scan to the
columns the report reads, pushes the Silver filters into the Parquet reader and
runs everything up to the report's aggregate in a single stage. A deployment
that keeps Gold stored passes ``spark.table("fct_trips")`` to the same
operators instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import gold, silver
from tripyard.session import pin_utc
from tripyard.sources.storage import read_raw
from tripyard.sources.workspace import join_path

YELLOW = "yellow_trips"
GREEN = "green_trips"
ZONES = "taxi_zones"


def table_path(data_dir: str, table: str) -> str:
    return join_path(data_dir, f"{table}.parquet")


def raw_trips(spark: SparkSession, data_dir: str, table: str = YELLOW) -> DataFrame:
    pin_utc(spark)
    return read_raw(spark, table_path(data_dir, table))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, table_path(data_dir, ZONES))


def silver_trips(spark: SparkSession, data_dir: str, table: str = YELLOW) -> DataFrame:
    """Silver rows (without lineage columns) as a lazy plan over the raw scan."""
    return silver.clean_trips(raw_trips(spark, data_dir, table))


def staging_trips(spark: SparkSession, data_dir: str, table: str = YELLOW) -> DataFrame:
    return gold.stage_trips(silver_trips(spark, data_dir, table))


def fact_trips(spark: SparkSession, data_dir: str, table: str = YELLOW) -> DataFrame:
    return gold.fct_trips(
        staging_trips(spark, data_dir, table),
        gold.dim_vendors(spark),
        gold.dim_payment_types(spark),
    )
