"""Runnable streaming queries over a folder where raw yellow trip files land.

Each query streams ``yellow_trips*.parquet`` from ``data_dir`` until every
file present has been processed (an available-now trigger), then returns what
its sink holds. Outputs and checkpoints go to a fresh folder under the shared
checkpoint location; pointing a long-running deployment at the same folders
makes it resume instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.plans import layers
from tripyard.session import pin_utc
from tripyard.sources.workspace import new_run_folder

RAW_PATTERN = "yellow_trips*.parquet"
