"""Approximate aggregates and sampling.

Sketches (quantile summaries, HyperLogLog) merge map-side, so per-group
state crossing the network is bounded by the sketch size, not the group size;
the stated error bounds hold for any group size. Sampling is a per-row
Bernoulli draw inside each task, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error 1/accuracy: 0.1% here, within a 1% error budget.
QUANTILE_ACCURACY = 1000
# 2^16 registers: a relative standard deviation of 0.4%, so a 2% budget is five deviations.
DISTINCT_REGISTERS_LOG2 = 16


def approx_duration_percentiles(fact: DataFrame) -> DataFrame:
    """Per month: exact trip count and estimated 50th/90th/99th percentile minutes."""
    summary = fact.groupBy("trip_year", "trip_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("trip_duration_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("__q"),
    )
    return summary.select(
        "trip_year",
        "trip_month",
        "trips",
        F.col("__q")[0].alias("p50_minutes"),
        F.col("__q")[1].alias("p90_minutes"),
        F.col("__q")[2].alias("p99_minutes"),
    )


def approx_distinct_trip_ids(fact: DataFrame) -> DataFrame:
    """Per month: exact row count and estimated number of distinct trip keys."""
    return fact.groupBy("trip_year", "trip_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", DISTINCT_REGISTERS_LOG2)).alias("approx_distinct_trip_ids"),
    )


def approx_zone_fare_median(fact: DataFrame) -> DataFrame:
    """Per pickup zone over the whole period: trips and estimated median fare."""
    return fact.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_amount", 0.5, QUANTILE_ACCURACY).alias("approx_median_fare"),
    )


def stratified_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 20230101) -> DataFrame:
    """Each fact row drawn independently with probability ``fraction``.

    Independent draws sample every (month, vendor) stratum at the same rate;
    ``sample_weight`` (1 / fraction) scales estimates back up.
    """
    return fact.sample(withReplacement=False, fraction=fraction, seed=seed).withColumn(
        "sample_weight", F.lit(1.0 / fraction)
    )
