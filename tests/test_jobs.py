"""Stored layers: input variants, replacement of old data, empty input, lineage."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.test_worked_example import A, D, E, RAW_SCHEMA, T, faulty_copies
from tripyard.operators import silver
from tripyard.operators.silver import MissingColumnsError
from tripyard.plans import jobs, layers
from tripyard.plans import queries as q
from tripyard.sources import storage


def write_raw(spark, rows, folder, schema=RAW_SCHEMA, rename=None):
    df = spark.createDataFrame(rows, schema)
    for old, new in (rename or {}).items():
        df = df.withColumnRenamed(old, new)
    df.write.mode("overwrite").parquet(folder)
    return folder


def gold_of(spark, source, root):
    jobs.refresh(spark, source, root, raise_on_failure=False)
    return sorted(tuple(r) for r in jobs.read_gold(spark, os.path.join(root, "gold"), "mart_monthly_revenue").collect())


def test_green_and_mixed_names_give_the_same_gold(spark, scratch_dir):
    rows = [A, D, E]
    yellow = gold_of(spark, write_raw(spark, rows, os.path.join(scratch_dir, "y")), os.path.join(scratch_dir, "ly"))
    green = gold_of(
        spark,
        write_raw(spark, rows, os.path.join(scratch_dir, "g"), rename={
            "tpep_pickup_datetime": "lpep_pickup_datetime", "tpep_dropoff_datetime": "lpep_dropoff_datetime"}),
        os.path.join(scratch_dir, "lg"),
    )
    mixed = gold_of(
        spark,
        write_raw(spark, rows, os.path.join(scratch_dir, "m"), rename={
            "tpep_dropoff_datetime": "lpep_dropoff_datetime"}),
        os.path.join(scratch_dir, "lm"),
    )
    assert yellow == green == mixed


def test_yellow_time_columns_win_over_green(spark):
    df = spark.createDataFrame([A], RAW_SCHEMA).withColumns(
        {"lpep_pickup_datetime": F.lit(T("2020-01-01 00:00:00")), "lpep_dropoff_datetime": F.lit(None)}
    )
    assert silver.resolve_time_columns(df) == ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    (row,) = silver.clean_trips(df).collect()
    assert row.pickup_datetime == T("2023-01-15 08:00:00")


def test_missing_columns_are_all_named(spark, scratch_dir):
    df = spark.createDataFrame([A], RAW_SCHEMA).drop("tpep_pickup_datetime", "fare_amount")
    with pytest.raises(MissingColumnsError) as error:
        silver.clean_trips(df)
    assert error.value.missing == ["pickup_datetime", "fare_amount"]
    source = os.path.join(scratch_dir, "raw")
    df.write.parquet(source)
    with pytest.raises(MissingColumnsError):
        jobs.build_silver(spark, source, os.path.join(scratch_dir, "b"), os.path.join(scratch_dir, "s"))
    assert not os.path.exists(os.path.join(scratch_dir, "b"))


def test_malformed_text_values(spark):
    schema = RAW_SCHEMA.replace("passenger_count double", "passenger_count string").replace(
        "fare_amount double", "fare_amount string"
    )
    good = [None if v is None else str(v) if i in (3, 9) else v for i, v in enumerate(A)]
    bad_passengers = list(good)
    bad_passengers[3] = "x"  # made-up malformed value for the test
    bad_fare = list(good)
    bad_fare[9] = "x"  # made-up malformed value for the test
    bad_fare[6] = 5
    rows = silver.clean_trips(spark.createDataFrame([tuple(bad_passengers), tuple(bad_fare)], schema)).collect()
    assert len(rows) == 1 and rows[0].passenger_count == 1


def test_overwrite_replaces_every_old_partition(spark, scratch_dir):
    bronze, silver_path = os.path.join(scratch_dir, "bronze"), os.path.join(scratch_dir, "silver")
    jobs.build_silver(spark, write_raw(spark, [A], os.path.join(scratch_dir, "r1")), bronze, silver_path)
    result = jobs.build_silver(spark, write_raw(spark, [E], os.path.join(scratch_dir, "r2")), bronze, silver_path)
    def folders(path):
        return sorted(n for n in os.listdir(path) if not n.startswith((".", "_")))

    assert folders(silver_path) == ["year=2023"]
    assert folders(os.path.join(silver_path, "year=2023")) == ["month=2"]
    assert result.silver.count() == 1
    assert storage.read_bronze(spark, bronze).count() == 1


def test_rerun_leaves_the_same_rows(spark, scratch_dir):
    source = write_raw(spark, [A, D, E, *faulty_copies()], os.path.join(scratch_dir, "raw"))
    root = os.path.join(scratch_dir, "lake")
    first = gold_of(spark, source, root)
    second = gold_of(spark, source, root)
    assert first == second
    paths = jobs.layer_paths(root)
    assert spark.read.parquet(paths["bronze"]).count() == 13
    assert spark.read.parquet(paths["silver"]).count() == 3


def test_nothing_valid_gives_empty_layers_with_schemas(spark, scratch_dir):
    source = write_raw(spark, faulty_copies(), os.path.join(scratch_dir, "raw"))
    root = os.path.join(scratch_dir, "lake")
    report = jobs.refresh(spark, source, root).collect()
    assert len(report) == 5 and all(r.passed for r in report)
    mart = jobs.read_gold(spark, os.path.join(root, "gold"), "mart_monthly_revenue")
    assert mart.count() == 0
    assert mart.columns == [f.name for f in __import__("tripyard.operators.gold", fromlist=["x"]).MART_SCHEMA]


def test_bronze_lineage_and_shared_ingestion_time(spark, scratch_dir):
    source = write_raw(spark, [A, D, E], os.path.join(scratch_dir, "raw"))
    when = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)
    result = jobs.build_silver(spark, source, os.path.join(scratch_dir, "b"), os.path.join(scratch_dir, "s"), when)
    bronze = result.bronze.collect()
    assert len(bronze) == 3
    assert {r.ingested_at for r in bronze} == {dt.datetime(2024, 5, 1, 12, 0)}
    assert all(r.source_path.endswith(".parquet") and "raw" in r.source_path for r in bronze)
    assert {r.ingested_at for r in result.silver.collect()} == {dt.datetime(2024, 5, 1, 12, 0)}


def test_silver_pushes_filters_into_the_scan(spark, sf0001):
    raw = storage.read_raw(spark, os.path.join(sf0001, "yellow_trips.parquet"))
    plan = silver.clean_trips(raw)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in plan


def test_required_columns_report(spark, sf0001):
    from tripyard.plans import queries as q

    rows = {(r.source_table, r.field): (r.source_column, r.present)
            for r in q.required_columns_check(spark, sf0001).collect()}
    assert len(rows) == 26
    assert rows[("yellow_trips", "pickup_datetime")] == ("tpep_pickup_datetime", True)
    assert rows[("green_trips", "dropoff_datetime")] == ("lpep_dropoff_datetime", True)
    assert rows[("green_trips", "rate_code_id")] == ("RatecodeID", True)


def test_a_missing_silver_is_an_error_and_an_empty_one_is_not(spark, sf0001, scratch_dir):
    rows = layers.silver_trips(spark, sf0001)
    with pytest.raises(AnalysisException):
        storage.read_silver(spark, os.path.join(scratch_dir, "missing"), rows.schema)
    path = os.path.join(scratch_dir, "silver")
    storage.write_silver(rows.limit(0), path)
    assert storage.read_silver(spark, path, rows.schema).count() == 0


def test_gold_jobs_leave_other_tables_alone_and_stored_gold_can_be_checked(spark, sf0001, scratch_dir):
    spark.range(3).write.saveAsTable("fct_trips")
    silver_path, gold_root = os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "gold")
    storage.write_silver(layers.silver_trips(spark, sf0001), silver_path)
    jobs.build_gold(spark, storage.read_silver(spark, silver_path), gold_root)
    assert spark.table("fct_trips").count() == 3
    spark.sql("DROP TABLE fct_trips")
    checked = {(row.model, row.column_name, row.check_name): row.failures for row in jobs.check_gold(spark, silver_path, gold_root).collect()}
    declared = q.quality_report(spark, sf0001).collect()
    assert checked == {(row.model, row.column_name, row.check_name): row.failures for row in declared}
    with pytest.raises(AnalysisException):
        jobs.check_gold(spark, silver_path, os.path.join(scratch_dir, "missing"))
