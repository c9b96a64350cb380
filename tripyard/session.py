"""Session settings every entry point applies.

Trip times are zoneless wall-clock values. Epoch arithmetic, calendar parts and
the zoned Silver timestamps are only stable when the session time zone is
fixed, so every job pins it to UTC on the caller's session (it never creates or
stops one behind the caller's back).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def pin_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def unsorted_folders(spark: SparkSession, most: int = 32) -> Iterator[None]:
    """Let tasks that write to partition folders in here keep a file open for each folder.

    Otherwise a task first sorts all its rows by folder, which takes memory for every one
    of them, or spills. Only rows of a task with more than ``most`` folders are still sorted.
    """
    before = spark.conf.get(_OPEN_FILES, None)
    spark.conf.set(_OPEN_FILES, most)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_FILES)
        else:
            spark.conf.set(_OPEN_FILES, before)


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """A writer for stored layers. Trip keys are half as long in zstd as in Spark's usual snappy."""
    return df.write.option("compression", "zstd")


# Defaults for cluster runs, applied only where the deployment sets nothing.
# Adaptive execution merges small shuffle partitions into ones of about 256 MB
# and splits skewed join partitions, but never adds partitions for a large
# shuffle, so shuffles start with many. Streaming state stays on local disk,
# not on the heap, since de-duplication remembers every record.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(app_name: str = "tripyard", master: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the trip jobs.

    The time zone is pinned to UTC; the cluster defaults above fill in only
    settings the deployment left unset. The UI server is kept off.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    configured = spark.sparkContext.getConf()
    for key, value in CLUSTER_DEFAULTS.items():
        if not configured.contains(key):
            spark.conf.set(key, value)
    return pin_utc(spark)
