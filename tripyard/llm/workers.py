"""Python code for Spark's workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import tripyard

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in Python workers, and batches fit for whole texts.

    Operators with Python functions call this, so that a job also runs from a
    checkout that only the driver's machine has. Rows that hold documents are
    thousands of times larger than the usual ones, so unless the application sets a
    batch size itself, a thousand rows travel to a worker at a time.
    """
    if not spark.sparkContext.getConf().contains(_BATCH_ROWS):
        spark.conf.set(_BATCH_ROWS, 1000)
    context = spark.sparkContext
    name = "tripyard-library"
    if not any(file.endswith(f"{name}.zip") for file in context.listFiles):
        package = os.path.dirname(os.path.abspath(tripyard.__file__))
        archive = shutil.make_archive(
            os.path.join(tempfile.mkdtemp(), name), "zip", os.path.dirname(package), os.path.basename(package)
        )
        context.addPyFile(archive)
