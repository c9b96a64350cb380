"""Stored layers that change at once: stops midway, rollbacks, new files only, merged files."""

from __future__ import annotations

import os

import pytest

from tests.test_jobs import write_raw
from tests.test_stored_layers import files_of
from tests.test_worked_example import A, D, E
from tripyard.operators import silver
from tripyard.operators.quality import QualityCheckFailed
from tripyard.plans import jobs, layers


class Stopped(Exception):
    """Stands for a job that dies."""


def stop(*args, **kwargs):
    raise Stopped


def trips_in(spark, root):
    """Trips in the fact table and, by month, in the mart."""
    mart = jobs.read_gold(spark, root, "mart_monthly_revenue").collect()
    return jobs.read_gold(spark, root, "fct_trips").count(), sorted((row.trip_month, row.total_trips) for row in mart)


def silver_of(spark, rows, folder):
    return silver.clean_trips(spark.read.parquet(write_raw(spark, rows, folder)))


def test_rollbacks_go_back_one_change_at_a_time(spark, scratch_dir):
    root = os.path.join(scratch_dir, "gold")
    states = []
    for number, rows in enumerate([[A], [A, D], [A, D, E]]):
        jobs.build_gold(spark, silver_of(spark, rows, os.path.join(scratch_dir, str(number))), root)
        states.append(trips_in(spark, root))
    for state in reversed(states[:-1]):
        jobs.roll_back_gold(spark, root)
        assert trips_in(spark, root) == state
    before = files_of(root)
    with pytest.raises(ValueError, match="no state before"):
        jobs.roll_back_gold(spark, root)
    assert files_of(root) == before and trips_in(spark, root) == states[0]
    jobs.build_gold(spark, silver_of(spark, [E], os.path.join(scratch_dir, "again")), root)
    jobs.roll_back_gold(spark, root)
    assert trips_in(spark, root) == states[0]
