"""Per-trip Column expressions: durations, percentages, calendar parts, key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.rounding import round_half_up


def duration_seconds(start: Column, end: Column) -> Column:
    """End minus start, each first cut to whole epoch seconds (bigint).

    Cutting each end first means 00.9 s to 01.1 s counts as one second, which a
    plain difference of the instants would round to zero.
    """
    return F.unix_seconds(end.cast("timestamp")) - F.unix_seconds(start.cast("timestamp"))


def duration_minutes(seconds: Column) -> Column:
    """Seconds over 60 as a double, rounded half up to 2 places."""
    return round_half_up(seconds.cast("double") / F.lit(60.0), 2)


def percentage_of(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` to 2 places when ``whole`` is positive, else 0.0.

    A NULL part on a positive whole stays NULL; the value may be negative or
    above 100, since nothing bounds the inputs.
    """
    return F.when(whole > 0, round_half_up(part / whole * F.lit(100.0), 2)).otherwise(F.lit(0.0))


def calendar_year(ts: Column) -> Column:
    return F.year(ts)


def calendar_month(ts: Column) -> Column:
    return F.month(ts)


def add_calendar_parts(df, column: str = "pickup_datetime"):
    """Add ``year`` and ``month`` of ``column`` (a trip belongs to its pickup month)."""
    return df.withColumns({"year": calendar_year(F.col(column)), "month": calendar_month(F.col(column))})


def surrogate_key(*columns: Column) -> Column:
    """Lower-case hex MD5 of the parts' text, concatenated with no separator.

    A NULL part counts as the empty string. Timestamps render as
    ``yyyy-MM-dd HH:mm:ss`` with trailing fractional zeros trimmed, which is
    Spark's plain string cast.
    """
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in columns]
    return F.md5(F.concat(*parts))


def normalized_zero(col: Column) -> Column:
    """The value with -0.0 folded into 0.0, for equality on doubles."""
    return F.when(col == F.lit(0.0), F.lit(0.0)).otherwise(col)
