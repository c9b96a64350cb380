"""What reports over all trips move between tasks."""

from __future__ import annotations

import re

from tripyard.plans import queries as q


def shuffles(df):
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))


def test_trip_features_shuffle_trips_once_for_zones_and_once_for_routes(spark, sf0001):
    assert len(shuffles(q.trip_features(spark, sf0001))) == 2


def test_shared_rides_shuffle_few_columns(spark, sf0001):
    moved = [columns.split(", ") for columns in shuffles(q.pooled_ride_potential(spark, sf0001))]
    assert moved and max(map(len, moved)) <= 8 < len(q.fct_trips(spark, sf0001).columns)
