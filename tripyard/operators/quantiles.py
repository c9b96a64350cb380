"""Exact and approximate quantiles per group, without gathering a group in one task.

``exact_median`` never sorts a whole group. A quantile sketch (Spark's
``percentile_approx``, mergeable map-side) brackets the median between two
values whose ranks are guaranteed to straddle it; rows below the bracket are
only counted, rows above are dropped, and only the rows inside the bracket --
a fraction of about ``8 / accuracy`` of the group -- are ranked, after
collapsing equal values into (value, count) pairs. A hot group holding a
third of all trips therefore ranks a few thousandths of its rows, spread over
the cluster by a shuffle on (group, value) before the per-group window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.lookups import bounded
from tripyard.sources.workspace import shared_root

DEFAULT_ACCURACY = 5000


def exact_median(df: DataFrame, keys: list[str], value: Column, name: str = "median",
                 accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact median of ``value`` per ``keys`` group over non-NULL values.

    An even count gives the mean of the two middle values. Groups whose values
    are all NULL are absent from the result (join it back for a NULL).
    Spark orders NaN above every number, and so does this median.
    """
    margin = 4.0 / accuracy
    shared_root(df.sparkSession)
    vals = df.select(*keys, value.cast("double").alias("__v")).where(F.col("__v").isNotNull())
    bounds = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx(
            "__v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy
        ).alias("__b"),
    )
    # one row per group: stored once, then broadcast (after a size check) so
    # the values are never shuffled by group key, however hot a group is
    bounds = bounded(
        bounds.select(*keys, "__n", F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi")).checkpoint()
    )
    # side -1: below the bracket (only counted), 0: inside (ranked), 1: above
    side = F.when(F.col("__v") < F.col("__lo"), F.lit(-1)).when(F.col("__v") > F.col("__hi"), F.lit(1)).otherwise(
        F.lit(0)
    )
    tagged = null_safe_join(vals, bounds, keys).select(*keys, "__n", side.alias("__side"), "__v")
    hist = (
        tagged.where(F.col("__side") <= 0)
        .groupBy(*keys, "__n", "__side", F.when(F.col("__side") == 0, F.col("__v")).alias("__val"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    order = Window.partitionBy(*keys).orderBy("__side", "__val").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = hist.withColumn("__upto", F.sum("__c").over(order)).withColumn(
        "__from", F.col("__upto") - F.col("__c")
    )
    k1 = F.floor((F.col("__n") - 1) / 2)
    k2 = F.floor(F.col("__n") / 2)

    def covers(k):
        return (F.col("__from") <= k) & (k < F.col("__upto"))

    def pick(k):
        hit = covers(k)
        checked = F.when(
            hit & (F.col("__side") != 0), F.raise_error(F.lit("median bracket missed; raise accuracy"))
        ).otherwise(F.col("__val"))
        return F.max(F.when(hit, checked))

    picked = ranked.groupBy(*keys).agg(pick(k1).alias("__m1"), pick(k2).alias("__m2"))
    return picked.select(*keys, ((F.col("__m1") + F.col("__m2")) / F.lit(2.0)).alias(name))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   broadcast_right: bool = False) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL, keeping one copy of each key.

    ``broadcast_right`` broadcasts the right side after checking its size,
    for a per-group summary joined back to the rows it summarizes.
    """
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = eq if cond is None else cond & eq
    if broadcast_right:
        renamed = bounded(renamed.checkpoint())
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])
