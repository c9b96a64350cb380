"""Reading raw trip files and storing the Bronze, Silver and Gold layers.

* Raw files are read with the schema stored in their footers.
* Bronze is every raw row plus two lineage columns, unpartitioned, replaced in
  full on each run.
* Silver is laid out as ``year=Y/month=M`` folders. The writer uses static
  partition overwrite, so a load replaces every old partition: with dynamic
  overwrite a single stray January row would silently replace all of January.
* Gold tables are stored in releases (see ``releases``), so a job that dies half-way
  leaves the old ones; the staging model is a view that stores no rows.

Replacing Bronze or Silver at a path deletes the old output first, so a job that dies
half-way can leave nothing there, but never a mix; re-running restores it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.session import compact_writer, unsorted_folders
from tripyard.sources import releases
from tripyard.sources.workspace import join_path

INGESTED_AT = "ingested_at"
SOURCE_PATH = "source_path"
PARTITION_COLUMNS = ("year", "month")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read raw Parquet (a file, folder or glob) with the schema in its files."""
    return spark.read.parquet(path)


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """The ``path`` and ``length`` of all Parquet files under some folders; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(list(paths)).select("path", "length")


def ingestion_time(when: dt.datetime | None = None) -> Column:
    """A single ingestion instant as a literal, so every row of a run agrees."""
    when = when or dt.datetime.now(dt.timezone.utc)
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return F.lit(when).cast("timestamp")


def tag_lineage(df: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Add ``ingested_at`` (one value per run) and ``source_path`` (each row's file).

    The file path comes from the scan's hidden ``_metadata`` column, which
    keeps filters and column pruning pushed into the Parquet reader.
    """
    return df.withColumns(
        {
            INGESTED_AT: ingestion_time(ingested_at),
            SOURCE_PATH: F.col("_metadata.file_path"),
        }
    )


def write_bronze(df: DataFrame, path: str) -> None:
    """Replace Bronze at ``path`` with every tagged row, unpartitioned."""
    compact_writer(df).mode("overwrite").parquet(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_silver(df: DataFrame, path: str, rebalance: bool = False) -> None:
    """Replace Silver at ``path`` as ``year=Y/month=M`` folders.

    By default there is no shuffle: each task writes one file per month it holds. Trip files arrive roughly in time order,
    so a task holds one or two months. ``rebalance=True`` adds one shuffle that
    evens out file sizes, for inputs whose months are scattered across files.
    """
    if rebalance:
        df = df.hint("rebalance", *PARTITION_COLUMNS)
    with unsorted_folders(df.sparkSession):
        (
            compact_writer(df).mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(path)
        )


def append_silver(df: DataFrame, path: str) -> None:
    """Append rows to Silver's month folders without touching earlier files."""
    with unsorted_folders(df.sparkSession):
        compact_writer(df).mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)


def replace_partition(df: DataFrame, path: str, partition: dict[str, int]) -> None:
    """Replace one partition's folder under ``path`` with ``df``, whose rows all belong to it.

    New files are complete before the old ones go; other partitions are left untouched.
    """
    if df.isEmpty():  # Dynamic overwrite replaces only partitions that get rows.
        folder = join_path(path, *[f"{name}={value}" for name, value in partition.items()])
        compact_writer(df.drop(*partition)).mode("overwrite").parquet(folder)
    else:
        with unsorted_folders(df.sparkSession):
            compact_writer(df).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition).parquet(path)


def read_silver(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read stored Silver, exposing ``year`` and ``month`` as columns.

    An empty partitioned write leaves no files to infer from, so the writer's
    schema can be passed along; with it an empty Silver reads as zero rows. A
    missing path is an error either way.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model under ``name`` without storing rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(
    df: DataFrame, name: str, path: str, partition_by: tuple[str, ...] = (), *, database: str
) -> DataFrame:
    """Store a model as a table at ``path``, replacing it in full, and return it as stored.

    The new rows are written next to the old ones. Then the table's name in ``database``
    (created if need be) switches to them, so a job that dies while it writes leaves the
    old table readable.

    ``partition_by`` lays the table out in folders (each task writes the
    partitions it holds; no shuffle), so readers filtering on those columns
    skip the other folders.
    """
    root, folder = path.rstrip("/").rsplit("/", 1)
    partitions = releases.write_rows(df, root, folder, partition_by)
    return releases.register(df.sparkSession, root, folder, df.schema, partitions, database, name)


def partition_counts(spark: SparkSession, silver_path: str, schema: StructType | None = None) -> DataFrame:
    """Rows per stored ``year``/``month`` partition of Silver.

    Counting only needs the partition values, which Spark reads from folder
    names, so the scan decodes no data columns.
    """
    silver = read_silver(spark, silver_path, schema)
    return silver.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("trips"))
