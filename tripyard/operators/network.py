"""Zone network analytics: weighted PageRank and demand-profile clusters.

Both work on aggregates of the trips -- flows per zone pair, pickups per zone
and hour -- whose size is bounded by the zone domain, so the iterative parts
run over a few thousand rows however many trips there are. Iterations cut
their lineage with reliable checkpoints in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.sources.workspace import shared_root

DAMPING = 0.85


def zone_flows(fact: DataFrame) -> DataFrame:
    """Edge weights: fact rows per (pickup zone, dropoff zone), both non-NULL."""
    return (
        fact.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def pagerank(fact: DataFrame, damping: float = DAMPING, tol: float = 1e-9, max_iter: int = 400,
             check_every: int = 2) -> DataFrame:
    """Weighted PageRank over pickup-to-dropoff flows; ranks sum to 1.

    rank(v) = (1-d)/N + d * (sum over u of rank(u) w(u,v) / W(u)
                              + sum over zones u without outflow of rank(u) / N).

    Power iteration from the uniform vector. Zones without outflow send their
    rank along an edge to a NULL destination, so one join and one aggregate
    per iteration yield both every zone's inflow and the mass to spread
    evenly; a window over the per-zone rows (one row per zone) attaches that
    mass. Each iteration reads the previous ranks once, and every
    ``check_every`` iterations the ranks are checkpointed to the shared
    checkpoint folder, which cuts the lineage and measures the change.
    """
    shared_root(fact.sparkSession)
    # one scan of the trips: rows per (pickup, dropoff) pair, NULL ends kept
    pairs = (
        fact.groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .checkpoint()
    )
    flows = pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = (
        pairs.select(F.col("src").alias("zone_id"))
        .unionByName(pairs.select(F.col("dst").alias("zone_id")))
        .where(F.col("zone_id").isNotNull())
        .distinct()
        .checkpoint()
    )
    n = nodes.count()
    out_weight = flows.groupBy("src").agg(F.sum("w").alias("out_w"))
    moves = flows.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    sinks = nodes.join(out_weight.withColumnRenamed("src", "zone_id"), "zone_id", "left_anti").select(
        F.col("zone_id").alias("src"), F.lit(None).cast(nodes.schema["zone_id"].dataType).alias("dst"),
        F.lit(1.0).alias("p"),
    )
    edges = moves.unionByName(sinks).checkpoint()
    zero = nodes.select(F.col("zone_id").alias("dst"), F.lit(0.0).alias("flow"))
    everyone = Window.partitionBy()
    ranks = nodes.select("zone_id", F.lit(1.0 / n).alias("rank"))
    done = 0
    while done < max_iter:
        previous = ranks
        for _ in range(check_every):
            flow = ranks.join(edges, ranks["zone_id"] == edges["src"]).select(
                "dst", (F.col("rank") * F.col("p")).alias("flow")
            )
            totals = flow.unionByName(zero).groupBy("dst").agg(F.sum("flow").alias("flow"))
            spread = F.sum(F.when(F.col("dst").isNull(), F.col("flow")).otherwise(F.lit(0.0))).over(everyone)
            ranks = (
                totals.withColumn("__spread", spread)
                .where(F.col("dst").isNotNull())
                .select(
                    F.col("dst").alias("zone_id"),
                    (
                        F.lit((1.0 - damping) / n)
                        + F.lit(damping) * (F.col("flow") + F.col("__spread") / F.lit(float(n)))
                    ).alias("rank"),
                )
            )
            done += 1
        ranks = ranks.checkpoint()
        change = (
            ranks.join(previous.withColumnRenamed("rank", "__prev"), "zone_id")
            .agg(F.max(F.abs(F.col("rank") - F.col("__prev"))).alias("d"))
            .first()["d"]
        )
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {done} iterations")
    total = F.sum("rank").over(everyone)
    return ranks.select(F.col("zone_id").cast("int").alias("zone_id"), (F.col("rank") / total).alias("rank"))


def hourly_profiles(fact: DataFrame) -> DataFrame:
    """Per pickup zone: trips and the share of its pickups in each hour 0-23."""
    per_hour = (
        fact.where(F.col("pickup_location_id").isNotNull())
        .withColumn("__hour", F.hour("pickup_datetime"))
        .groupBy("pickup_location_id")
        .pivot("__hour", list(range(24)))
        .agg(F.count(F.lit(1)))
    )
    hours = [F.coalesce(F.col(str(h)), F.lit(0)) for h in range(24)]
    total = sum(hours[1:], hours[0])
    return per_hour.select(
        "pickup_location_id",
        total.cast("bigint").alias("trips"),
        *[(h / total).alias(f"h{i}") for i, h in enumerate(hours)],
    )


def zone_clusters(fact: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Pickup zones grouped into ``k`` clusters by their 24-hour demand shape.

    Each zone's profile is its share of pickups per hour (so busy and quiet
    zones with the same daily rhythm land together); k-means runs on those
    vectors. Output: zone, cluster, trips and the zone's busiest hour.
    """
    profiles = hourly_profiles(fact)
    shares = [F.col(f"h{i}") for i in range(24)]
    vec = profiles.withColumn("features", array_to_vector(F.array(*shares)))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(vec)
    peak = F.array_position(F.array(*shares), F.array_max(F.array(*shares))) - 1
    return model.transform(vec).select(
        F.col("pickup_location_id").cast("int").alias("pickup_location_id"),
        F.col("cluster").cast("int").alias("cluster"),
        "trips",
        peak.cast("int").alias("peak_hour"),
    )
