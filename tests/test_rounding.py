"""The rounding rules and exact sums against Python's Decimal arithmetic."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tripyard.functions.aggregates import mean, rows, summarize, total
from tripyard.functions.rounding import round_column, round_half_up


def binary_half_away(x: float, places: int) -> float:
    return float(Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def shortest_half_up(x: float, places: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_gold_rounding_uses_the_exact_binary_value(spark):
    rng = random.Random(2)
    values = [1.005, 1.115, 0.125, -0.125, -1.005, 2.675, 0.49999999999999994, 1e15 + 0.5, -3.5e-5]
    values += [s / 200 for s in range(1, 3000)] + [-s / 600 for s in range(1, 3000)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_column("x", 2).alias("r2"), round_column("x", 4).alias("r4")).collect()
    for r in got:
        assert r.r2 == binary_half_away(r.x, 2), r.x
        assert r.r4 == binary_half_away(r.x, 4), r.x
    assert binary_half_away(1.005, 2) == 1.0 and shortest_half_up(1.005, 2) == 1.01


def test_gold_rounding_keeps_null_nan_and_infinity(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "x double")
    got = [r.r for r in df.select(round_column("x").alias("r")).collect()]
    assert got[0] is None and math.isnan(got[1]) and got[2] == float("inf")


def test_silver_rounding_is_half_up_on_the_shortest_form(spark):
    values = [1.005, 2.675, 0.125, 33.335, 1 / 3, 12.344999]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", round_half_up(F.col("x")).alias("r")).collect():
        assert r.r == shortest_half_up(r.x, 2)


def test_exact_sums_and_means(spark):
    rng = random.Random(4)
    rows_ = [(g, round(rng.uniform(-100, 100), 2)) for g in range(5) for _ in range(300)]
    rows_ += [(5, 0.1), (5, 0.2), (5, None), (6, None), (7, float("nan")), (7, 1.0), (8, 0.125), (8, 0.01)]
    rows_ += [(9, round(rng.uniform(0, 100), 2)) for _ in range(3000)] + [(9, 0.125), (9, 1e-9)]
    df = spark.createDataFrame(rows_, "g int, x double")
    out = {
        r.g: r
        for r in summarize(df, ["g"], [rows("n"), total("s", F.col("x"), None), mean("m", F.col("x"), None)]).collect()
    }
    for g in range(10):
        xs = [x for k, x in rows_ if k == g and x is not None]
        if g == 7:
            assert math.isnan(out[g].s) and math.isnan(out[g].m)
            continue
        if not xs:
            assert out[g].s is None and out[g].m is None
            continue
        exact = sum(Decimal(repr(x)) for x in xs)
        assert out[g].s == float(exact)
        assert out[g].m == float(exact) / len(xs)
