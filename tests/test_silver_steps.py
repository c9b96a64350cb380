"""Single steps on literal rows that each must change or remove."""

from __future__ import annotations

from tests.test_worked_example import A, RAW_SCHEMA, T
from tripyard.operators import gold, silver
from tripyard.operators.standing import zone_cab_shortfall


def converted(spark, **changes):
    """Trip A once as it is, and once with each raw value replaced."""
    names = [field.split()[0] for field in RAW_SCHEMA.split(", ")]
    rows = [A] + [tuple(value if name == column else old for name, old in zip(names, A)) for column, values in changes.items() for value in values]
    return silver.standardize(spark.createDataFrame(rows, RAW_SCHEMA))


def test_only_a_missing_passenger_count_becomes_one(spark):
    rows = silver.fill_defaults(converted(spark, passenger_count=[None, 0.0, 2.7, float("nan")])).collect()
    assert [row.passenger_count for row in rows] == [2, 1, 0, 2, 1]


def test_trips_without_a_positive_duration_go(spark):
    # The dropoffs: a second after the pickup, at it, within the same second, before it, and missing.
    dropoffs = [T("2023-01-15 08:00:01"), T("2023-01-15 08:00:00"), T("2023-01-15 08:00:00.900000"), T("2023-01-15 07:00:00"), None]
    timed = silver.with_duration_seconds(converted(spark, tpep_dropoff_datetime=dropoffs))
    assert [row.trip_duration_seconds for row in silver.require_positive(timed, ["trip_duration_seconds"]).collect()] == [930, 1]
    assert silver.apply_filters(timed).count() == 2


def test_staging_checks_distance_and_total_but_not_the_fare(spark):
    rows = converted(spark, trip_distance=[0.0, -1.0, None], total_amount=[-0.01, None, 0.0], fare_amount=[-5.0])
    staged = gold.guard_staging(gold.project_staging(silver.enrich(silver.with_duration_seconds(rows)))).collect()
    assert [(row.trip_distance, row.total_amount, row.fare_amount) for row in staged] == [(3.5, 25.0, 20.0), (3.5, 0.0, 20.0), (3.5, 25.0, -5.0)]


def test_cabs_that_must_stand_at_midnight(spark):
    at = lambda clock: T(f"2023-01-01 {clock}:00")
    rows = [(1, at("08:00"), 2, at("08:20")), (1, at("09:00"), None, at("09:10")), (2, at("08:10"), 1, at("08:30"))]
    rows += [(3, at("10:00"), 4, at("10:05")), (4, at("10:05"), 3, at("10:30")), (3, at("10:00"), 4, at("10:05"))]
    fact = spark.createDataFrame(rows, "pickup_location_id int, pickup_datetime timestamp_ntz, dropoff_location_id int, dropoff_datetime timestamp_ntz")
    found = {row.zone_id: tuple(row)[2:] for row in zone_cab_shortfall(fact).collect()}
    assert found == {1: (2, 1, 1, at("08:00")), 2: (1, 1, 1, at("08:10")), 3: (1, 1, 1, at("10:00")), 4: (1, 1, 0, None)}
