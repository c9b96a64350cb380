"""End-to-end jobs: raw files to Bronze and Silver, Silver to Gold, full refresh.

Each job uses the caller's session and never stops it. Every layer is replaced
in full on each run, so re-running after a failure (or a lost executor
mid-write, which Spark's committer rolls back) leaves the same stored rows and
never doubles them. Gold changes all at once: until a run has stored all of it, readers
see the Gold of the run before.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripyard.operators import gold, quality, silver
from tripyard.session import pin_utc
from tripyard.sources import releases, storage
from tripyard.sources.workspace import join_path, new_run_name

GOLD_TABLES = ("dim_vendors", "dim_payment_types", "fct_trips", "mart_monthly_revenue")
STAGING_VIEW = "stg_nyc_trips"
#: Stored beside the Gold tables: what the declared checks find, per pickup month.
MONTH_CHECKS = "month_checks"
# The fact table is stored by pickup month, so month-bounded reports prune it.
FACT_PARTITIONS = ("trip_year", "trip_month")


@dataclass
class SilverResult:
    bronze: DataFrame
    silver: DataFrame
    silver_path: str
    ingested_at: dt.datetime


def build_silver(
    spark: SparkSession,
    source: str | DataFrame,
    bronze_path: str,
    silver_path: str,
    ingested_at: dt.datetime | None = None,
    rebalance: bool = False,
    rejects_path: str | None = None,
) -> SilverResult:
    """Land raw files as Bronze, then clean the stored Bronze into Silver.

    Required fields are validated before anything is written, so a file
    lacking one fails with a single error naming every missing field. Silver is
    built from the stored Bronze, so both layers carry the same ``ingested_at``
    and the source is read once. ``source`` is a path, or rows of raw files as read from
    them, such as a selection, which then needs no copy. With ``rejects_path`` the rows the Silver
    filters drop are stored there too, as raw values with the first rule each
    breaks, replaced on every run.
    """
    pin_utc(spark)
    raw = source if isinstance(source, DataFrame) else storage.read_raw(spark, source)
    silver.require_fields(raw)
    when = ingested_at or dt.datetime.now(dt.timezone.utc)
    storage.write_bronze(storage.tag_lineage(raw, when), bronze_path)
    bronze = storage.read_bronze(spark, bronze_path)
    cleaned = silver.clean_trips(bronze)
    storage.write_silver(cleaned, silver_path, rebalance=rebalance)
    if rejects_path is not None:
        rejects = silver.label_rejects(bronze).drop(storage.INGESTED_AT, storage.SOURCE_PATH)
        rejects.write.mode("overwrite").parquet(rejects_path)
    stored = storage.read_silver(spark, silver_path, cleaned.schema)
    return SilverResult(bronze, stored.select(*cleaned.columns), silver_path, when)


def build_gold(
    spark: SparkSession, silver_df: DataFrame, gold_root: str, database: str | None = None
) -> dict[str, DataFrame]:
    """Build the Gold star schema from Silver and store it under ``gold_root``.

    Staging is published as a view (no rows stored). The two lookups, the fact
    table (partitioned by pickup year and month) and the mart are stored, and replace
    their predecessors all at once when the last is complete. Their names in
    ``database``, or in one made for this run, follow.
    """
    pin_utc(spark)
    database = database or new_run_name("gold")
    staging = storage.publish_view(gold.stage_trips(silver_df), STAGING_VIEW)
    tables = store_trips(spark, silver_df, gold_root, {})
    releases.publish(spark, gold_root, tables)
    return {STAGING_VIEW: staging, **register_gold(spark, gold_root, tables, database)}


def store_trips(
    spark: SparkSession, silver_df: DataFrame, gold_root: str, tables: dict[str, releases.Partitions], run: str | None = None
) -> dict[str, releases.Partitions]:
    """Add Silver rows to Gold, and return what its tables then consist of.

    ``tables`` is what they consist of now; nothing of it changes. The mart and the check
    counts are computed anew for the months that get trips, from the stored fact table.
    Readers see the result once it is published.
    """
    run = run or releases.new_run()
    vendors, payments = gold.dim_vendors(spark), gold.dim_payment_types(spark)
    fact = gold.fct_trips(gold.stage_trips(silver_df), vendors, payments)
    added = releases.write_rows(fact, gold_root, "fct_trips", FACT_PARTITIONS, run=run)
    trips = releases.with_partitions(tables.get("fct_trips", {}), added)
    months = releases.read_partitions(spark, gold_root, "fct_trips", gold.FACT_SCHEMA, {month: trips[month] for month in added})
    parts = {"mart_monthly_revenue": gold.monthly_revenue(months), MONTH_CHECKS: quality.monthly_failures(months)}
    return tables | {
        "dim_vendors": releases.write_rows(vendors, gold_root, "dim_vendors", run=run),
        "dim_payment_types": releases.write_rows(payments, gold_root, "dim_payment_types", run=run),
        "fct_trips": trips,
        **{name: tables.get(name, {}) | releases.write_rows(part, gold_root, name, FACT_PARTITIONS, run=run) for name, part in parts.items()},
    }


def register_gold(spark: SparkSession, gold_root: str, tables: dict[str, releases.Partitions], database: str) -> dict[str, DataFrame]:
    """Let the names of the Gold tables in ``database`` show these partitions."""
    return {name: releases.register(spark, gold_root, name, gold_schema(spark, name), tables[name], database) for name in GOLD_TABLES}


def gold_schema(spark: SparkSession, name: str) -> StructType:
    """The schema of a Gold table."""
    fixed = {"fct_trips": gold.FACT_SCHEMA, "mart_monthly_revenue": gold.MART_SCHEMA, MONTH_CHECKS: quality.MONTH_SCHEMA}
    return fixed.get(name) or {"dim_vendors": gold.dim_vendors, "dim_payment_types": gold.dim_payment_types}[name](spark).schema


def read_gold(spark: SparkSession, gold_root: str, name: str, release: releases.Release | None = None) -> DataFrame:
    """A Gold table as stored. An empty one has no rows; a missing one is an error."""
    return releases.read_table(spark, gold_root, name, gold_schema(spark, name), release)


def roll_back_gold(spark: SparkSession, gold_root: str, database: str | None = None) -> None:
    """Return all Gold tables to what they held before the last change, from stored Gold alone.

    Checks run after Gold is published, so bad data can be in use before it is found.
    Without an earlier state this is an error and changes nothing. A rollback can be
    followed by another, to the state before that.
    """
    pin_utc(spark)
    release = releases.roll_back(spark, gold_root)
    if database:
        register_gold(spark, gold_root, release.tables, database)


def stored_checks(spark: SparkSession, gold_root: str) -> DataFrame:
    """The report of the declared checks, from the counts stored with Gold; no trip is read."""
    release = releases.current_release(spark, gold_root)
    return quality.declared_report(*(read_gold(spark, gold_root, name, release) for name in (MONTH_CHECKS, "mart_monthly_revenue")))


def check_gold(spark: SparkSession, silver_path: str, gold_root: str) -> DataFrame:
    """Run the declared checks on the Gold tables as they are stored; nothing is rebuilt.

    The staging model is a view, so it is checked on stored Silver. A missing table
    is an error.
    """
    pin_utc(spark)
    tables = {name: read_gold(spark, gold_root, name) for name in GOLD_TABLES}
    stored = storage.read_silver(spark, silver_path, gold.SILVER_INPUTS)
    return quality.quality_report(tables | {STAGING_VIEW: gold.stage_trips(stored)})


def layer_paths(root: str) -> dict[str, str]:
    return {
        "bronze": join_path(root, "bronze"),
        "silver": join_path(root, "silver"),
        "silver_rejects": join_path(root, "silver_rejects"),
        "gold": join_path(root, "gold"),
    }


def refresh(
    spark: SparkSession,
    source: str,
    root: str,
    ingested_at: dt.datetime | None = None,
    raise_on_failure: bool = True,
    database: str | None = None,
) -> DataFrame:
    """Refresh every layer from raw files to Gold, then run the checks.

    A failed step stops the later ones. Checks run after Gold is published;
    when any fails the run raises ``QualityCheckFailed`` carrying the report.
    Returns the five-row report.
    """
    pin_utc(spark)
    paths = layer_paths(root)
    result = build_silver(
        spark, source, paths["bronze"], paths["silver"], ingested_at, rejects_path=paths["silver_rejects"]
    )
    build_gold(spark, result.silver, paths["gold"], database)
    rows = stored_checks(spark, paths["gold"]).collect()
    if raise_on_failure and any(not r.passed for r in rows):
        raise quality.QualityCheckFailed(rows)
    return spark.createDataFrame(rows, quality.REPORT_SCHEMA)
