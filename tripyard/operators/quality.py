"""Data-quality checks on the Gold tables.

A check passes when it finds no offending rows. ``not_null`` counts rows
whose column is NULL; ``unique`` counts distinct non-NULL values that occur
more than once (one failure per value, not per row). The report reads each
model once: its not-NULL checks are conditional counts, and a uniqueness check
is a grouped count (partial aggregation collapses repeats before the shuffle)
from which the not-NULL counts of the same pass are summed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

REPORT_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("column_name", StringType()),
        StructField("check_name", StringType()),
        StructField("failures", LongType()),
        StructField("passed", BooleanType()),
    ]
)


#: What ``monthly_failures`` returns.
MONTH_SCHEMA = StructType(
    [StructField(name, IntegerType()) for name in ("trip_year", "trip_month")]
    + [StructField(name, LongType()) for name in ("null_keys", "null_distances", "repeated_keys")]
)


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    name: str  # "not_null" or "unique"


# The declared checks, in report order.
DECLARED_CHECKS = (
    Check("stg_nyc_trips", "trip_id", "not_null"),
    Check("stg_nyc_trips", "trip_distance", "not_null"),
    Check("fct_trips", "trip_id", "not_null"),
    Check("fct_trips", "trip_id", "unique"),
    Check("mart_monthly_revenue", "gross_revenue", "not_null"),
)


class QualityCheckFailed(RuntimeError):
    """Raised by a refresh when any check fails; carries the report rows."""

    def __init__(self, report_rows: list):
        self.report_rows = report_rows
        failed = [f"{r.model}.{r.column_name} {r.check_name}: {r.failures}" for r in report_rows if not r.passed]
        super().__init__("data-quality checks failed: " + "; ".join(failed))


def null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def duplicate_keys(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row, with counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def _row(check: Check, failures) -> DataFrame:
    return F.struct(
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.name).alias("check_name"),
        failures.cast("bigint").alias("failures"),
        (failures == 0).alias("passed"),
    )


def _model_failures(df: DataFrame, items: list[tuple[int, Check]]) -> DataFrame:
    """One row per check of one model, from a single pass over the model.

    With a uniqueness check the rows are grouped by its column once (partial
    aggregation collapses repeats map-side): the NULL group's size is that
    column's not-NULL failure count, groups above one row are its uniqueness
    failures, and other not-NULL counts are summed across the groups.
    """
    for _i, c in items:
        if c.name not in ("not_null", "unique"):
            raise ValueError(f"unknown check {c.name}")
    uniques = [(i, c) for i, c in items if c.name == "unique"]
    nulls = [(i, c) for i, c in items if c.name == "not_null"]
    if not uniques:
        agg = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"f{i}") for i, c in nulls])
        extra = []
    else:
        key = uniques[0][1].column
        per_value = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(c.column).isNull()).alias(f"__null{i}") for i, c in nulls],
        )
        agg = per_value.agg(
            *[F.coalesce(F.sum(f"__null{i}"), F.lit(0)).alias(f"f{i}") for i, c in nulls],
            *[
                F.count_if(F.col(key).isNotNull() & (F.col("__rows") > 1)).alias(f"f{i}")
                for i, c in uniques
                if c.column == key
            ],
        )
        extra = [(i, c) for i, c in uniques if c.column != key]
    done = [(i, c) for i, c in items if (i, c) not in extra]
    rows = agg.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("pos"), _row(c, F.col(f"f{i}")).alias("r")) for i, c in done]))
    )
    for i, c in extra:
        dup = duplicate_keys(df, c.column).agg(F.count(F.lit(1)).alias("f"))
        rows = rows.unionByName(dup.select(F.lit(i).alias("pos"), _row(c, F.col("f")).alias("r")))
    return rows


def quality_report(tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """One row per check: model, column, check name, failures and passed.

    ``tables`` maps model names to DataFrames; each model is read once.
    """
    by_model: dict[str, list[tuple[int, Check]]] = {}
    for i, check in enumerate(checks):
        by_model.setdefault(check.model, []).append((i, check))
    report = None
    for model, items in by_model.items():
        part = _model_failures(tables[model], items)
        report = part if report is None else report.unionByName(part)
    return report.orderBy("pos").select("r.*")


def monthly_failures(fact: DataFrame) -> DataFrame:
    """What the declared checks find in the fact table, per pickup month.

    Equal trip keys have equal pickup times, so repeated keys always lie in one month and
    the months' counts add up to those of the whole table. The staging model has the fact
    table's rows one for one, so its NULLs are counted here too: one pass does for both.
    """
    per_key = fact.groupBy("trip_year", "trip_month", "trip_id").agg(
        F.count(F.lit(1)).alias("__rows"), F.count_if(F.col("trip_distance").isNull()).alias("__distances")
    )
    is_null = F.col("trip_id").isNull()
    return per_key.groupBy("trip_year", "trip_month").agg(
        F.sum(F.when(is_null, F.col("__rows")).otherwise(0)).alias("null_keys"),
        F.sum("__distances").alias("null_distances"),
        F.count_if(~is_null & (F.col("__rows") > 1)).alias("repeated_keys"),
    )


def declared_report(failures: DataFrame, mart: DataFrame) -> DataFrame:
    """The report of the declared checks, from ``monthly_failures`` and the revenue mart."""
    revenues = mart.select(F.col("gross_revenue").isNull().cast("bigint").alias("null_revenues"))
    counts = ("null_keys", "null_distances", "null_keys", "repeated_keys", "null_revenues")
    totals = failures.unionByName(revenues, allowMissingColumns=True).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in dict.fromkeys(counts))
    )
    return totals.select(F.inline(F.array(*(_row(check, F.col(name)) for check, name in zip(DECLARED_CHECKS, counts)))))


def raise_on_failure(report: DataFrame) -> list:
    """Collect the (small, one row per check) report and raise if any failed."""
    rows = report.collect()
    if any(not r.passed for r in rows):
        raise QualityCheckFailed(rows)
    return rows


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REPORT_SCHEMA)
