"""Bronze to Silver: resolve, convert, filter and enrich raw trip records.

Yellow-cab files name their times ``tpep_``, green-cab files ``lpep_``; the
rest of the thirteen required fields share names. Conversions use
``try_cast`` so a malformed value becomes NULL instead of failing the job
(integer conversion truncates; out-of-range values become NULL). The whole
chain is projections and filters over the scan, so Catalyst fuses it into one
code-generated stage with no shuffle, and the filters on raw columns are
pushed into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.trips import (
    calendar_month,
    calendar_year,
    duration_minutes,
    duration_seconds,
    percentage_of,
)

# Time columns in order of preference: yellow-cab names first, then green-cab.
PICKUP_CANDIDATES = ("tpep_pickup_datetime", "lpep_pickup_datetime")
DROPOFF_CANDIDATES = ("tpep_dropoff_datetime", "lpep_dropoff_datetime")

# Silver fields that get a new column: (silver name, raw name, type).
# The two time fields take their raw name from the candidates above.
RENAMED_FIELDS = (
    ("vendor_id", "VendorID", "int"),
    ("pickup_datetime", None, "timestamp"),
    ("dropoff_datetime", None, "timestamp"),
    ("rate_code_id", "RatecodeID", "int"),
    ("pickup_location_id", "PULocationID", "int"),
    ("dropoff_location_id", "DOLocationID", "int"),
)

# Silver fields converted in place under their raw name: (name, type).
IN_PLACE_FIELDS = (
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("total_amount", "double"),
)

# The thirteen required fields in their documented order, with the raw column
# (or time candidates) that feeds each.
REQUIRED_FIELDS = (
    ("vendor_id", ("VendorID",)),
    ("pickup_datetime", PICKUP_CANDIDATES),
    ("dropoff_datetime", DROPOFF_CANDIDATES),
    ("passenger_count", ("passenger_count",)),
    ("trip_distance", ("trip_distance",)),
    ("rate_code_id", ("RatecodeID",)),
    ("payment_type", ("payment_type",)),
    ("fare_amount", ("fare_amount",)),
    ("tip_amount", ("tip_amount",)),
    ("tolls_amount", ("tolls_amount",)),
    ("total_amount", ("total_amount",)),
    ("pickup_location_id", ("PULocationID",)),
    ("dropoff_location_id", ("DOLocationID",)),
)

DEFAULTS = {"passenger_count": 1}

# Silver filters in the order they are applied: (step name, reject reason).
FILTER_STEPS = (
    ("times_present", "missing_time"),
    ("distance_positive", "bad_distance"),
    ("fare_non_negative", "bad_fare"),
    ("total_non_negative", "bad_total"),
    ("duration_positive", "bad_duration"),
)


class MissingColumnsError(ValueError):
    """Raised when raw input lacks required fields; names every one missing."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("raw trip input is missing required fields: " + ", ".join(missing))


@dataclass(frozen=True)
class FieldSource:
    field: str
    column: str | None


def resolve_sources(columns: list[str]) -> list[FieldSource]:
    """The raw column feeding each required field (None when absent).

    Names match case-sensitively; each time end is decided separately, so a
    file with only a ``tpep_`` dropoff still takes an ``lpep_`` pickup.
    """
    present = set(columns)
    out = []
    for field, candidates in REQUIRED_FIELDS:
        column = next((c for c in candidates if c in present), None)
        out.append(FieldSource(field, column))
    return out


def resolve_time_columns(df: DataFrame) -> tuple[str, str]:
    """(pickup column, dropoff column), preferring yellow-cab names."""
    sources = {s.field: s.column for s in resolve_sources(df.columns)}
    missing = [f for f in ("pickup_datetime", "dropoff_datetime") if sources[f] is None]
    if missing:
        raise MissingColumnsError(missing)
    return sources["pickup_datetime"], sources["dropoff_datetime"]


def require_fields(df: DataFrame) -> dict[str, str]:
    """Map each required field to its raw column, or raise naming all missing."""
    sources = resolve_sources(df.columns)
    missing = [s.field for s in sources if s.column is None]
    if missing:
        raise MissingColumnsError(missing)
    return {s.field: s.column for s in sources}


def standardize(df: DataFrame) -> DataFrame:
    """Convert the thirteen fields: six under Silver names, seven in place.

    The raw columns keep their positions; the renamed fields are appended in
    their documented order. One ``withColumns`` keeps it a single projection.
    """
    sources = require_fields(df)
    in_place = {name: F.col(name).try_cast(dtype) for name, dtype in IN_PLACE_FIELDS}
    converted = df.withColumns(in_place)
    renamed = {
        name: F.col(sources[name]).try_cast(dtype) for name, _raw, dtype in RENAMED_FIELDS
    }
    return converted.withColumns(renamed)


def fill_defaults(df: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Replace NULLs after conversion: a missing passenger count becomes 1."""
    defaults = DEFAULTS if defaults is None else defaults
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def with_duration_seconds(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "trip_duration_seconds",
        duration_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime")),
    )


def _tests(pickup: Column, dropoff: Column, distance: Column, fare: Column, total: Column, seconds: Column) -> list[Column]:
    """The Silver tests, in the order of ``FILTER_STEPS``.

    A NULL operand makes a comparison NULL, and ``where`` drops it; NaN
    compares greater than every number in Spark, so it passes ``> 0``.
    """
    zero = F.lit(0.0)
    return [pickup.isNotNull() & dropoff.isNotNull(), distance > zero, fare >= zero, total >= zero, seconds > F.lit(0)]


def require_present(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def require_positive(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) > 0)
    return df.where(cond)


def require_non_negative(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) >= 0)
    return df.where(cond)


def apply_filters(df: DataFrame) -> DataFrame:
    """Keep rows passing every Silver test (needs ``trip_duration_seconds``)."""
    fields = ("pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount", "total_amount", "trip_duration_seconds")
    return df.where(reduce(Column.__and__, _tests(*map(F.col, fields))))


def enrich(df: DataFrame) -> DataFrame:
    """Add minutes, tip percentage and the pickup year and month."""
    return df.withColumns(
        {
            "trip_duration_minutes": duration_minutes(F.col("trip_duration_seconds")),
            "tip_percentage": percentage_of(F.col("tip_amount"), F.col("fare_amount")),
            "year": calendar_year(F.col("pickup_datetime")),
            "month": calendar_month(F.col("pickup_datetime")),
        }
    )


def clean_trips(bronze: DataFrame) -> DataFrame:
    """Bronze (raw rows, tagged or not) to Silver rows, as one lazy plan of all steps above."""
    return (
        bronze.transform(standardize).transform(fill_defaults).transform(with_duration_seconds)
        .transform(apply_filters).transform(enrich)
    )


def raw_tests(raw: DataFrame) -> list[tuple[str, str, Column]]:
    """The Silver tests as predicates over raw columns, in filter order.

    Each entry is (funnel step, reject reason, predicate). The predicates
    convert values exactly as ``standardize`` does, so they agree with the
    filters ``clean_trips`` applies.
    """
    sources = require_fields(raw)
    pickup = F.col(sources["pickup_datetime"]).try_cast("timestamp")
    dropoff = F.col(sources["dropoff_datetime"]).try_cast("timestamp")
    distance = F.col(sources["trip_distance"]).try_cast("double")
    fare = F.col(sources["fare_amount"]).try_cast("double")
    total = F.col(sources["total_amount"]).try_cast("double")
    preds = _tests(pickup, dropoff, distance, fare, total, duration_seconds(pickup, dropoff))
    return [(step, reason, F.coalesce(p, F.lit(False))) for (step, reason), p in zip(FILTER_STEPS, preds)]


def reject_reason(raw: DataFrame) -> Column:
    """The first Silver test a raw row breaks, or NULL when it passes them all."""
    reason = None
    for _step, label, passed in raw_tests(raw):
        reason = F.when(~passed, F.lit(label)) if reason is None else reason.when(~passed, F.lit(label))
    return reason


def label_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows the Silver tests drop, unchanged, with the first test broken.

    Silver rows plus these rejects are exactly the raw rows.
    """
    return raw.withColumn("reject_reason", reject_reason(raw)).where(
        F.col("reject_reason").isNotNull()
    )


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows remaining after each Silver test in turn, and rows each removes.

    One pass over the data: every cumulative test becomes a conditional count
    in a single global aggregate (partial counts per task, one tiny merge).
    """
    steps = [("raw", F.lit(True))]
    cumulative = F.lit(True)
    for step, _label, passed in raw_tests(raw):
        cumulative = cumulative & passed
        steps.append((step, cumulative))
    counts = raw.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_s, cond) in enumerate(steps)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("step_order"),
                F.lit(name).alias("step"),
                F.col(f"c{i}").cast("bigint").alias("rows_remaining"),
                (F.col(f"c{i - 1}") - F.col(f"c{i}") if i else F.lit(0)).cast("bigint").alias("rows_removed"),
            )
            for i, (name, _c) in enumerate(steps)
        ]
    )
    return counts.select(F.inline(rows))
