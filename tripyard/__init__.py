"""Taxi-trip lakehouse on Spark.

Raw trip files are landed as Bronze with lineage, cleaned and enriched into a
Silver layer partitioned by pickup month, modelled as a Gold star schema
(staging view, vendor and payment lookups, trip fact table, monthly revenue
mart) and checked by data-quality rules. Every step is a DataFrame
transformation, so Catalyst plans the whole chain and the work scales with the
cluster.

Sub-packages:

* ``functions`` -- Column expressions: durations, percentages, surrogate key,
  exact decimal sums and the two rounding rules.
* ``sources``   -- reading raw files, the Bronze/Silver/Gold sinks, the shared
  work folder and warehouse delivery.
* ``operators`` -- DataFrame -> DataFrame building blocks: Silver cleaning,
  Gold modelling, quality checks, reports and analytics.
* ``plans``     -- runnable jobs and queries over a folder of raw tables.
* ``streaming`` -- Structured Streaming versions of the landing and reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
