"""Physical-plan properties: pruning, pushdown, partition pruning, broadcasts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.test_worked_example import A, D, RAW_SCHEMA, faulty_copies
from tripyard.__main__ import main
from tripyard.operators import gold
from tripyard.plans import jobs
from tripyard.plans import queries as q
from tripyard.sources import storage


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_the_columns_it_needs(spark, sf0001):
    plan = plan_text(q.monthly_revenue(spark, sf0001))
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    for unused in ("airport_fee", "congestion_surcharge", "store_and_fwd_flag", "extra", "mta_tax"):
        assert unused not in read_schema
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_staging_filter_on_month_prunes_silver_partitions(spark, scratch_dir):
    source = os.path.join(scratch_dir, "raw")
    spark.createDataFrame([A, D, *faulty_copies()], RAW_SCHEMA).write.parquet(source)
    result = jobs.build_silver(spark, source, os.path.join(scratch_dir, "b"), os.path.join(scratch_dir, "s"))
    stored = storage.read_silver(spark, result.silver_path)
    january = gold.stage_trips(stored).where((F.col("trip_year") == 2023) & (F.col("trip_month") == 1))
    plan = plan_text(january)
    assert "PartitionFilters: [isnotnull(year" in plan and "(month#" in plan
    assert january.count() == 2


def test_command_line_exit_codes(spark, scratch_dir):
    clean = os.path.join(scratch_dir, "clean")
    spark.createDataFrame([A, D], RAW_SCHEMA).write.parquet(clean)
    repeated = os.path.join(scratch_dir, "repeated")
    spark.createDataFrame([A, A, D], RAW_SCHEMA).write.parquet(repeated)
    assert main(["refresh", "--input-path", clean, "--root", os.path.join(scratch_dir, "l1")]) == 0
    assert main(["refresh", "--input-path", repeated, "--root", os.path.join(scratch_dir, "l2")]) == 1
    assert main([
        "bronze-to-silver", "--input-path", clean, "--bronze-output", os.path.join(scratch_dir, "b"),
        "--silver-output", os.path.join(scratch_dir, "s"),
    ]) == 0
    assert spark.read.parquet(os.path.join(scratch_dir, "s")).count() == 2
