"""A hand-worked example through every layer, with literal expected values.

Five trips (a to e) plus ten copies of trip a that each break one Silver rule.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from tripyard.operators import gold, quality, silver
from tripyard.plans import jobs

RAW_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, PULocationID bigint, "
    "DOLocationID bigint, payment_type bigint, fare_amount double, tip_amount double, "
    "tolls_amount double, total_amount double"
)


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def trip(vendor, pickup, dropoff, passengers, distance, payment, fare, tip, tolls, total, zone):
    return (vendor, pickup, dropoff, passengers, distance, 1.0, zone, 200, payment, fare, tip, tolls, total)


A = trip(1, T("2023-01-15 08:00:00"), T("2023-01-15 08:15:30"), 2.0, 3.5, 1, 20.0, 5.0, 0.0, 25.0, 100)
B = trip(None, T("2023-01-20 10:00:00"), T("2023-01-20 10:10:00"), None, 1.0, 0, 0.0, 2.0, 0.0, 2.0, 7)
C = trip(6, T("2023-01-21 10:00:00"), T("2023-01-21 10:20:00"), 0.0, 2.0, 2, 10.0, None, 0.0, 10.0, 7)
D = trip(2, T("2023-01-31 23:50:00"), T("2023-02-01 00:10:20"), 1.0, 8.25, 1, 30.0, 10.0, 6.55, 46.55, 50)
E = trip(2, T("2023-02-01 09:00:00.900000"), T("2023-02-01 09:00:01.100000"), 2.7, 0.1, 4, 4.0, -1.0, 0.0, 3.0, 50)


def faulty_copies():
    """Trip a ten times, each copy breaking one rule."""
    a = list(A)
    out = []
    for index, value in [
        (1, None),  # no pickup
        (2, None),  # no dropoff
        (2, a[1]),  # dropoff equal to pickup
        (2, T("2023-01-15 07:59:00")),  # dropoff before pickup
        (4, 0.0),  # zero distance
        (4, None),  # no distance
        (9, -1.0),  # negative fare
        (9, None),  # no fare
        (12, -1.0),  # negative total
        (12, None),  # no total
    ]:
        row = list(a)
        row[index] = value
        out.append(tuple(row))
    return out


EXPECTED_SILVER = {
    # trip_id: (passengers, seconds, minutes, tip percentage)
    "0c938713a5e0a7f2559527899cad2e97": (2, 930, 15.5, 25.0),
    "14c8a3fd363b91c25893517e75e1ca36": (1, 600, 10.0, 0.0),
    "e811785ac7591c687d2aeca4ada5ad46": (0, 1200, 20.0, None),
    "a773819a0acea6baf709a72953c69ba6": (1, 1220, 20.33, 33.33),
    "4bfaf7a02436fc6b637aa7cb4b1063b6": (2, 1, 0.02, -25.0),
}

EXPECTED_REPORT = [
    (2023, 2, "VeriFone Inc.", 1, 2, 0.1, 0.1, 4.0, -1.0, 3.0, -25.0, 0.02),
    (2023, 1, "VeriFone Inc.", 1, 1, 8.25, 8.25, 30.0, 10.0, 46.55, 33.33, 20.33),
    (2023, 1, "Creative Mobile Technologies, LLC", 1, 2, 3.5, 3.5, 20.0, 5.0, 25.0, 25.0, 15.5),
    (2023, 1, None, 2, 1, 3.0, 1.5, 10.0, 2.0, 12.0, 0.0, 15.0),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame([A, B, C, D, E, *faulty_copies()], RAW_SCHEMA)


def test_silver_keeps_the_five_valid_trips(spark, raw):
    clean = silver.clean_trips(raw)
    staged = gold.stage_trips(clean)
    rows = staged.join(clean.select("trip_duration_seconds", "pickup_datetime"), "pickup_datetime").collect()
    assert raw.count() == 15
    got = {r.trip_id: (r.passenger_count, r.trip_duration_seconds, r.trip_duration_minutes, r.tip_percentage)
           for r in rows}
    assert got == EXPECTED_SILVER


def test_report_and_checks(spark, raw):
    fact = gold.fct_trips(gold.stage_trips(silver.clean_trips(raw)), gold.dim_vendors(spark),
                          gold.dim_payment_types(spark))
    report = [tuple(r) for r in gold.order_revenue(gold.monthly_revenue(fact)).collect()]
    assert report == EXPECTED_REPORT
    staging = gold.stage_trips(silver.clean_trips(raw))
    checks = quality.quality_report(
        {"stg_nyc_trips": staging, "fct_trips": fact, "mart_monthly_revenue": gold.monthly_revenue(fact)}
    ).collect()
    assert [(c.model, c.column_name, c.check_name) for c in checks] == [
        (c.model, c.column, c.name) for c in quality.DECLARED_CHECKS
    ]
    assert all(c.passed and c.failures == 0 for c in checks)


def test_unlisted_codes_have_null_labels(spark, raw):
    fact = gold.fct_trips(gold.stage_trips(silver.clean_trips(raw)), gold.dim_vendors(spark),
                          gold.dim_payment_types(spark))
    labels = {(r.vendor_id, r.vendor_name, r.payment_type_id, r.payment_description) for r in fact.collect()}
    assert (None, None, 0, None) in labels
    assert (6, None, 2, "Cash") in labels


def test_null_check_finds_rows_b_and_c(spark, raw):
    fact = gold.fct_trips(gold.stage_trips(silver.clean_trips(raw)), gold.dim_vendors(spark),
                          gold.dim_payment_types(spark))
    missing = quality.null_violations(fact, "vendor_name").select("vendor_id").collect()
    assert sorted([r.vendor_id for r in missing], key=lambda v: -1 if v is None else v) == [None, 6]


def test_repeated_key_counts_once_and_refresh_raises(spark, scratch_dir):
    raw = spark.createDataFrame([A, A, A, D], RAW_SCHEMA)
    source = os.path.join(scratch_dir, "raw")
    raw.write.parquet(source)
    with pytest.raises(quality.QualityCheckFailed) as failure:
        jobs.refresh(spark, source, os.path.join(scratch_dir, "lake"))
    rows = {(r.model, r.check_name, r.column_name): r for r in failure.value.report_rows}
    assert rows[("fct_trips", "unique", "trip_id")].failures == 1
    mart = jobs.read_gold(spark, os.path.join(scratch_dir, "lake", "gold"), "mart_monthly_revenue")
    assert sum(r.total_trips for r in mart.collect()) == 4


def test_nan_distance_is_kept_and_poisons_its_group(spark):
    row = list(A)
    row[4] = float("nan")
    raw = spark.createDataFrame([tuple(row)], RAW_SCHEMA)
    fact = gold.fct_trips(gold.stage_trips(silver.clean_trips(raw)), gold.dim_vendors(spark),
                          gold.dim_payment_types(spark))
    (report,) = gold.monthly_revenue(fact).collect()
    assert report.total_trips == 1
    assert math.isnan(report.total_distance_miles) and math.isnan(report.avg_distance_miles)
    assert report.gross_revenue == 25.0


def test_ambiguous_key_collides(spark):
    first = list(A)
    first[1], first[6] = T("2023-01-15 08:00:00.100000"), 23
    second = list(A)
    second[1], second[6] = T("2023-01-15 08:00:00.120000"), 3
    raw = spark.createDataFrame([tuple(first), tuple(second)], RAW_SCHEMA)
    keys = {r.trip_id for r in gold.stage_trips(silver.clean_trips(raw)).collect()}
    assert keys == {"a04218635a7eb1e125814e3950e5e1d6"}
