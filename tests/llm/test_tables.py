"""Tables between the steps of a job."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripyard.llm.tables import discard, stored


def test_discarded_tables_leave_no_files_and_others_stay(spark):
    numbers = spark.range(100).groupBy((F.col("id") % 7).alias("part")).count()
    first, second = stored(numbers, "first"), stored(numbers, "second")
    folder = os.path.dirname(first.inputFiles()[0].removeprefix("file://"))
    assert os.path.isdir(folder)
    discard(first)
    assert not os.path.exists(folder)
    assert sorted(second.collect()) == sorted(numbers.collect())
