"""How layers are written: no sort of each task's rows by folder, small files, no copies."""

from __future__ import annotations

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.streaming.readwriter import DataStreamWriter

from tripyard.operators import silver
from tripyard.plans import jobs, layers
from tripyard.sources import storage

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def months(spark):
    return spark.range(0, 240, 1, 2).selectExpr("id", "cast(2023 as int) as year", "cast(id % 12 + 1 as int) as month")


@pytest.fixture
def open_files(spark, monkeypatch):
    """How many files a task could keep open in each write."""
    seen = []

    def watch(writer, method):
        write = getattr(writer, method)

        def watched(self, *args, **kwargs):
            seen.append(int(spark.conf.get(OPEN_FILES)))
            return write(self, *args, **kwargs)

        monkeypatch.setattr(writer, method, watched)

    watch(DataFrameWriter, "parquet")
    watch(DataStreamWriter, "start")
    return seen


def test_silver(spark, months, open_files, tmp_path):
    path = str(tmp_path / "silver")
    storage.write_silver(months, path)
    storage.append_silver(months, path)
    storage.replace_partition(months.where("month = 2"), path, {"year": 2023, "month": 2})
    assert len(open_files) == 3 and min(open_files) >= 12
    counts = {row.month: row.trips for row in storage.partition_counts(spark, path, months.schema).collect()}
    assert counts == {month: 20 if month == 2 else 40 for month in range(1, 13)}


def test_silver_from_selected_raw_rows_needs_no_copy_of_them(spark, sf0001, tmp_path):
    raw = layers.raw_trips(spark, sf0001).where("payment_type = 2")
    result = jobs.build_silver(spark, raw, str(tmp_path / "bronze"), str(tmp_path / "silver"))
    assert result.bronze.count() == raw.count() > 0
    assert result.silver.count() == silver.clean_trips(raw).count() > 0
    assert all(row.source_path.endswith("yellow_trips.parquet") for row in result.silver.select("source_path").distinct().collect())
