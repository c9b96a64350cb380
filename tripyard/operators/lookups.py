"""Joins against small reference tables whose size is checked before broadcast.

The zone table has a few hundred rows, but nothing in its schema promises
that. ``bounded`` counts it (a cheap action over a tiny table) and broadcasts
only under ``max_rows``; beyond that the join is left to the planner, which
uses a shuffle join (and adaptive execution may still switch strategies at run
time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 200_000


def bounded(dim: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``max_rows`` rows."""
    size = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if size <= max_rows else dim


def zone_labels(zones: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Zone attributes keyed by ``key`` (int), renamed as ``columns`` says.

    ``columns`` maps zone-table column names to output names. Zone ids are
    unique in the zone table, so a left join keeps every trip row once.
    """
    picked = zones.select(
        F.col("LocationID").cast("int").alias(key),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    return bounded(picked)


def label_zones(df: DataFrame, zones: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Left-join zone attributes onto ``df`` by the int zone column ``key``."""
    return df.join(zone_labels(zones, key, columns), on=key, how="left")
