"""Whole-table invariants between layers, on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tripyard.operators import gold, silver
from tripyard.plans import layers
from tripyard.plans import queries as q


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_layer_row_counts_agree(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = layers.raw_trips(spark, data_dir)
    cleaned = layers.silver_trips(spark, data_dir)
    fact = layers.fact_trips(spark, data_dir)
    rejects = silver.label_rejects(raw)
    mart_trips = gold.monthly_revenue(fact).agg(F.sum("total_trips")).first()[0]
    n_silver = cleaned.count()
    assert n_silver == fact.count() == mart_trips
    assert n_silver + rejects.count() == raw.count()
    funnel = {r.step: r.rows_remaining for r in q.cleaning_funnel(spark, data_dir).collect()}
    assert funnel["raw"] == raw.count() and funnel["duration_positive"] == n_silver
    assert q.bronze_landing(spark, data_dir).count() == raw.count()


def test_input_partitioning_changes_nothing(spark, sf001):
    raw = layers.raw_trips(spark, sf001)

    def mart(df):
        fact = gold.fct_trips(gold.stage_trips(silver.clean_trips(df)), gold.dim_vendors(spark),
                              gold.dim_payment_types(spark))
        return normalized([tuple(r) for r in gold.monthly_revenue(fact).collect()])

    assert mart(raw) == mart(raw.repartition(13)) == mart(raw.orderBy(F.rand(7)).coalesce(3))
