"""A key holding a third of all rows: results stay exact and no plan sends
that key's rows through a join keyed on it."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from tripyard.operators import distribution, quantiles


def skewed(spark, n=6000):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        zone = 132 if i % 3 == 0 else rng.randint(1, 40)  # zone 132 holds a third of the rows
        rows.append((2023, 1 + i % 2, zone, round(rng.uniform(3, 90), 2), round(rng.uniform(0.5, 20), 2)))
    return spark.createDataFrame(
        rows, "trip_year int, trip_month int, pickup_location_id int, fare_amount double, trip_distance double"
    ), rows


def test_hot_zone_median_is_exact_and_broadcast(spark):
    df, rows = skewed(spark)
    med = quantiles.exact_median(df, ["pickup_location_id"], F.col("fare_amount"), accuracy=200)
    plan = med._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    got = {r.pickup_location_id: r.median for r in med.collect()}
    hot = [f for _, _, z, f, _ in rows if z == 132]
    assert got[132] == statistics.median(hot)


def test_hot_month_fare_per_mile_outliers(spark):
    df, rows = skewed(spark)
    out = {(r.trip_year, r.trip_month): r for r in distribution.fare_per_mile_outliers(df).collect()}
    for month in (1, 2):
        rates = [f / d for y, m, _, f, d in rows if m == month and d >= 0.5 and f > 0]
        med = statistics.median(rates)
        mad = statistics.median([abs(r - med) for r in rates])
        r = out[(2023, month)]
        assert r.trips == len(rates)
        assert r.med_rate == med and r.mad_rate == mad
        assert r.outliers == sum(1 for x in rates if abs(x - med) > 5 * mad)
