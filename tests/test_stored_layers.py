"""Reloads, backlogs, reconciliation, exports and shared rides on small rows."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tests.test_jobs import write_raw
from tests.test_worked_example import A, E, T
from tripyard.operators.pooling import pooled_ride_potential
from tripyard.plans import jobs, layers
from tripyard.plans import queries as q
from tripyard.sources import warehouse


def files_of(path):
    return {name: os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(path) for name in names}


@pytest.fixture()
def lake(spark, scratch_dir):
    """Gold of one January trip twice and one February trip."""
    paths = jobs.layer_paths(scratch_dir)
    source = write_raw(spark, [A, A, E], os.path.join(scratch_dir, "raw"))
    jobs.build_gold(spark, jobs.build_silver(spark, source, paths["bronze"], paths["silver"]).silver, paths["gold"])
    return paths


def test_rows_of_a_retried_task_arrive_once(spark, sf0001, monkeypatch):
    monkeypatch.setenv("TRIPYARD_WAREHOUSE_RETRY_URL", "jdbc:derby:memory:retry;create=true")
    monkeypatch.setenv("TRIPYARD_WAREHOUSE_RETRY_DRIVER", "org.apache.derby.jdbc.EmbeddedDriver")
    target = warehouse.WarehouseTarget.from_environment("retry")
    rows = spark.read.parquet(os.path.join(sf0001, "taxi_zones.parquet"))
    rows = rows.unionAll(rows.where("LocationID < 10"))  # Repeated rows are rows of their own.
    keyed = warehouse.with_delivery_key(rows)
    warehouse.replace_table(rows.limit(3), target, "zones")
    warehouse.export_table(keyed.where("delivery_task = 0"), target, "zones_incoming")
    with pytest.raises(RuntimeError, match="zones is unchanged"):
        warehouse.take_delivery(spark, target, "zones", rows.columns, rows.count())
    assert warehouse.read_table(spark, target, "zones").count() == 3
    warehouse.export_table(keyed, target, "zones_incoming", mode="append")
    warehouse.take_delivery(spark, target, "zones", rows.columns, rows.count())
    got = warehouse.read_table(spark, target, "zones", split_by="LocationID", values=(1, 2, 3))
    assert got.rdd.getNumPartitions() == 4
    assert sorted(map(str, got.collect())) == sorted(map(str, rows.collect()))


def most_pairs(times):
    """The most pairs at most 300 s apart, trying to leave out or pair each trip in turn."""
    best = [0, 0]
    for i in range(1, len(times)):
        near = (times[i] - times[i - 1]).total_seconds() <= 300
        best.append(max(best[-1], best[-2] + near))
    return best[-1]


def test_shared_rides(spark, sf0001):
    clocks = ["01-01 08:00", "01-01 08:04", "01-01 08:08", "01-01 08:20", "01-31 23:58", "02-01 00:01"]
    example = [(1, 2, T(f"2023-{clock}:00"), x) for clock in clocks for x in (0.0, -0.0)] + [(None, 2, T("2023-01-01 08:00:00"), 1.0)]
    fact = spark.createDataFrame(example, "pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz, x double")
    assert [tuple(row) for row in pooled_ride_potential(fact).collect()] == [(1, 6, 2, 2 / 6)]

    routes = defaultdict(list)
    for row in layers.fact_trips(spark, sf0001).distinct().collect():
        routes[row.pickup_location_id, row.dropoff_location_id].append(row.pickup_datetime)
    zones = defaultdict(lambda: [0, 0])
    for (zone, _), times in routes.items():
        zones[zone][0] += len(times)
        zones[zone][1] += most_pairs(sorted(times))
    got = {row.pickup_location_id: [row.trips, row.rides_saved] for row in q.pooled_ride_potential(spark, sf0001).collect()}
    assert got == dict(zones)
