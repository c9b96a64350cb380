"""Reading the corpus tables and storing what several steps of a job reread."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tripyard.sources.workspace import join_path, new_run_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that ``stored`` made, by the table that reads each.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that ends in here."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The same rows, written to the shared folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation. So the
    shuffle files that led to the rows aren't kept either.
    """
    path = new_run_folder(frame.sparkSession, label)
    with _shuffles_freed(frame.sparkSession):
        frame.write.option("compression", "zstd").parquet(path)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once no later step rereads them."""
    for table in tables:
        jvm = table.sparkSession._jvm
        folder = jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        folder.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
