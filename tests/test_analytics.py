"""Queries without reference SQL, checked against brute force or their stated laws."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard.operators import estimates, network, quantiles, timeline
from tripyard.plans import analytics as an
from tripyard.plans import layers
from tripyard.plans import queries as q


def test_exact_median_matches_brute_force_including_hot_and_odd_groups(spark):
    rng = random.Random(3)
    rows = []
    for g in range(6):
        size = {0: 1, 1: 2, 2: 7, 3: 4000, 4: 30, 5: 11}[g]  # group 3 is hot
        for _ in range(size):
            rows.append((g, round(rng.uniform(-5, 50), 2)))
    rows += [(2, None), (None, 4.0), (None, 9.0), (7, None)]  # NULL keys and values
    rows += [(4, 3.0)] * 20  # many ties in one group
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.median for r in quantiles.exact_median(df, ["g"], F.col("v"), accuracy=50).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            expected[g] = statistics.median(vals)
    assert got.keys() == expected.keys()
    for g in expected:
        assert got[g] == pytest.approx(expected[g], abs=1e-12)


def _brute_peaks(trips):
    days = sorted({p.date() for p, _ in trips})
    out = {}
    for day in days:
        instants = {dt.datetime.combine(day, dt.time())}
        instants |= {p for p, _ in trips if p.date() == day} | {d for _, d in trips if d.date() == day}
        best = None
        for t in sorted(instants):
            n = sum(1 for p, d in trips if p <= t < d)
            if best is None or n > best[0]:
                best = (n, t)
        out[day] = best
    return out


def test_peak_concurrency_matches_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2023, 3, 1, 22, 0)
    trips = []
    for _ in range(150):
        start = base + dt.timedelta(minutes=rng.randint(0, 60 * 30))
        trips.append((start, start + dt.timedelta(minutes=rng.randint(1, 300))))
    trips += [trips[0]] * 3  # repeats count separately
    trips.append((dt.datetime(2023, 3, 4, 0, 0), dt.datetime(2023, 3, 4, 0, 5)))  # pickup at midnight
    df = spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = {r.pickup_date: (r.peak_trips, r.peak_at) for r in timeline.peak_concurrent_trips(df).collect()}
    assert got == _brute_peaks(trips)


def test_pagerank_matches_a_dense_solve(spark):
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (1, 5), (6, None), (None, 7)]
    df = spark.createDataFrame(edges, "pickup_location_id int, dropoff_location_id int")
    got = {r.zone_id: r.rank for r in network.pagerank(df, tol=1e-13).collect()}
    nodes = sorted({z for e in edges for z in e if z is not None})
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b in edges:
        if a is not None and b is not None:
            m[idx[b], idx[a]] += 1
    w = m.sum(axis=0)
    rank = np.ones(n) / n
    for _ in range(500):
        rank = 0.15 / n + 0.85 * (m[:, w > 0] @ (rank[w > 0] / w[w > 0]) + rank[w == 0].sum() / n)
    assert set(got) == set(nodes)
    for z in nodes:
        assert got[z] == pytest.approx(rank[idx[z]], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0)


def _rank_ok(values, v, p, tol=0.01):
    n = len(values)
    below_or_equal = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return below_or_equal >= (p - tol) * n and below <= (p + tol) * n


def test_approximate_percentiles_respect_the_rank_error(spark, sf001):
    fact = layers.fact_trips(spark, sf001)
    minutes = {}
    for r in fact.select("trip_year", "trip_month", "trip_duration_minutes").collect():
        minutes.setdefault((r.trip_year, r.trip_month), []).append(r.trip_duration_minutes)
    for r in estimates.approx_duration_percentiles(fact).collect():
        vals = minutes[(r.trip_year, r.trip_month)]
        assert r.trips == len(vals)
        for p, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes), (0.99, r.p99_minutes)):
            assert _rank_ok(vals, v, p)


def test_approximate_distinct_keys_within_two_percent(spark, sf001):
    fact = layers.fact_trips(spark, sf001)
    exact = {(r.trip_year, r.trip_month): r.n for r in
             fact.groupBy("trip_year", "trip_month").agg(F.count_distinct("trip_id").alias("n")).collect()}
    for r in estimates.approx_distinct_trip_ids(fact).collect():
        assert abs(r.approx_distinct_trip_ids - exact[(r.trip_year, r.trip_month)]) <= 0.02 * exact[
            (r.trip_year, r.trip_month)]


def test_approximate_zone_median_fare(spark, sf001):
    fact = layers.fact_trips(spark, sf001)
    fares = {}
    for r in fact.select("pickup_location_id", "fare_amount").collect():
        fares.setdefault(r.pickup_location_id, []).append(r.fare_amount)
    for r in estimates.approx_zone_fare_median(fact).collect():
        assert r.trips == len(fares[r.pickup_location_id])
        assert _rank_ok(fares[r.pickup_location_id], r.approx_median_fare, 0.5)


def test_stratified_sample_bounds(spark, sf001):
    fact = layers.fact_trips(spark, sf001)
    sample = estimates.stratified_sample(fact)
    keys = ["trip_year", "trip_month", "vendor_name"]
    sizes = {tuple(r[:3]): r[3] for r in fact.groupBy(*keys).count().collect()}
    drawn = {tuple(r[:3]): r[3] for r in sample.groupBy(*keys).count().collect()}
    for stratum, n in sizes.items():
        k = drawn.get(stratum, 0)
        assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1
    assert sample.select("sample_weight").distinct().collect()[0][0] == 100.0
    assert sample.drop("sample_weight").subtract(fact).count() == 0


@pytest.fixture(scope="module")
def silver01(spark):
    return layers.silver_trips(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


def test_fare_model_halves_the_baseline_error(spark, silver01):
    pred = an.models.fare_prediction(silver01)
    test = silver01.where(F.col("pickup_datetime") >= F.lit("2023-12-01").cast("timestamp")).where(
        F.col("pickup_datetime") < F.lit("2024-01-01").cast("timestamp"))
    assert pred.count() == test.count()
    scored = pred.join(
        test.select(F.col("fare_amount").alias("f"), "pickup_datetime", "rate_code_id", "trip_distance",
                    "trip_duration_seconds", "pickup_location_id", "dropoff_location_id").dropDuplicates(),
        ["pickup_datetime", "pickup_location_id", "dropoff_location_id"],
    ).where((F.col("rate_code_id") == 1) & (F.col("f") > 0) & (F.col("f") <= 500) & (F.col("trip_distance") <= 100)
            & (F.col("trip_duration_seconds") <= 10800)).select("fare_amount", "predicted_fare").distinct()
    train = silver01.where(F.col("pickup_datetime") < F.lit("2023-12-01").cast("timestamp")).where(
        F.col("pickup_datetime") >= F.lit("2023-01-01").cast("timestamp")).where(
        (F.col("rate_code_id") == 1) & (F.col("fare_amount") > 0) & (F.col("fare_amount") <= 500)
        & (F.col("trip_distance") <= 100) & (F.col("trip_duration_seconds") <= 10800))
    mean = train.agg(F.avg("fare_amount")).first()[0]
    rows = scored.collect()
    model = math.sqrt(sum((r.fare_amount - r.predicted_fare) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((r.fare_amount - mean) ** 2 for r in rows) / len(rows))
    assert model <= 0.5 * base


def test_tip_model_beats_the_median(spark, silver01):
    pred = an.models.tip_amount_prediction(silver01).collect()
    assert all(math.isfinite(r.predicted_tip) for r in pred)
    card = silver01.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    median = card.where(F.col("pickup_datetime") < F.lit("2023-12-01").cast("timestamp")).where(
        F.col("pickup_datetime") >= F.lit("2023-01-01").cast("timestamp")).agg(
        F.percentile("tip_amount", 0.5)).first()[0]
    model = sum(abs(r.tip_amount - r.predicted_tip) for r in pred) / len(pred)
    base = sum(abs(r.tip_amount - median) for r in pred) / len(pred)
    assert model <= 0.85 * base


def test_duration_model_beats_the_mean(spark, silver01):
    pred = an.models.trip_duration_prediction(silver01).collect()
    usable = silver01.where((F.col("trip_duration_seconds") <= 10800) & (F.col("trip_distance") > 0)
                            & (F.col("trip_distance") <= 100))
    mean = usable.where(F.col("pickup_datetime") < F.lit("2023-12-01").cast("timestamp")).where(
        F.col("pickup_datetime") >= F.lit("2023-01-01").cast("timestamp")).agg(
        F.avg("trip_duration_minutes")).first()[0]
    model = math.sqrt(sum((r.trip_duration_minutes - r.predicted_minutes) ** 2 for r in pred) / len(pred))
    base = math.sqrt(sum((r.trip_duration_minutes - mean) ** 2 for r in pred) / len(pred))
    assert model <= 0.75 * base


def test_forecast_beats_same_hour_last_week(spark, silver01):
    rows = an.forecast.demand_forecast(silver01).collect()
    assert len(rows) == 20 * 744
    zones = {r.pickup_location_id for r in rows}
    hourly = {}
    for r in (silver01.where(F.col("pickup_location_id").isin(*zones))
              .groupBy("pickup_location_id", F.date_trunc("hour", "pickup_datetime").alias("h")).count().collect()):
        hourly[(r.pickup_location_id, r.h)] = r["count"]
    model = sum(abs(r.actual_trips - r.forecast_trips) for r in rows) / len(rows)
    naive = sum(abs(r.actual_trips - hourly.get((r.pickup_location_id, r.hour_start - dt.timedelta(hours=168)), 0))
                for r in rows) / len(rows)
    assert all(r.forecast_trips >= 0 and math.isfinite(r.forecast_trips) for r in rows)
    assert model <= naive


def test_zone_clusters_cover_every_pickup_zone(spark, sf001):
    zones = {r[0] for r in q.stg_trips(spark, sf001).select("pickup_location_id").distinct().collect()}
    got = an.zone_clusters(spark, sf001).collect()
    assert {r.pickup_location_id for r in got} == zones
    assert {r.cluster for r in got} <= set(range(8))
