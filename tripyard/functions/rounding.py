"""Rounding rules and exact sums for money, distances and durations.

Two rounding rules are in use, one per layer:

* Silver rounds each trip's derived values half up on the shortest decimal
  form of the double (``1.005`` gives ``1.01``); that is Spark's ``round``.
* Gold rounds aggregates half away from zero on the double's exact binary
  value (``1.005`` is stored as ``1.00499999...`` and gives ``1.0``).

Gold sums and means are exact over the inputs' decimal values: amounts of at most
two decimals are summed as whole cents in a ``bigint`` (fast, code-generated, no
precision loss, headroom of 9e16 dollars per group) and those of up to ten decimals
as decimals. Only what neither holds, such as NaN and infinity, is summed as doubles
and added to the rest, so NaN stays visible in the result.

All expressions are built-in Column arithmetic, so they stay inside whole-stage
code generation and work as partial (map-side) plus final aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: Veltkamp's constant for splitting a double into two 26-bit halves.
_SPLITTER = 134217729.0


def round_half_up(col: Column, places: int = 2) -> Column:
    """Silver rule: half up on the shortest decimal form (Spark ``round``)."""
    return F.round(col, places)


def quote(name: str) -> str:
    """A column name as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def round_half_away_sql(x: str, places: int = 2) -> str:
    """SQL text: ``x`` rounded half away from zero on its exact binary value.

    ``p = x * 10**places`` is computed in double precision; its rounding error
    is recovered exactly with Dekker's product (the scale has at most 27
    significant bits, so the split products are exact). Only when ``p`` lands
    exactly on a half does the error decide the direction. NaN and infinity
    pass through; NULL stays NULL.
    """
    s = f"CAST({10 ** places} AS DOUBLE)"
    p = f"(({x}) * {s})"
    split = f"(({x}) * CAST({_SPLITTER!r} AS DOUBLE))"
    hi = f"({split} - ({split} - ({x})))"
    lo = f"(({x}) - {hi})"
    err = f"(({hi} * {s} - {p}) + {lo} * {s})"
    mag = f"abs({p})"
    up = f"round({mag}, 0)"
    # a tie: rounding half up moved the magnitude by exactly one half
    tie = f"({up} - {mag} = CAST(0.5 AS DOUBLE))"
    shrinks = f"(CASE WHEN {p} > 0 THEN {err} < 0 ELSE {err} > 0 END)"
    corrected = f"(CASE WHEN {tie} AND {shrinks} THEN {up} - CAST(1 AS DOUBLE) ELSE {up} END)"
    # beyond 2**53 / scale the spacing of doubles exceeds the rounding step, so
    # the nearest double to the rounded value is the value itself
    big = f"CAST({2.0 ** 53 / 10 ** places!r} AS DOUBLE)"
    return (
        f"(CASE WHEN ({x}) IS NULL THEN CAST(NULL AS DOUBLE) WHEN abs({x}) >= {big} THEN ({x}) "
        f"ELSE signum({p}) * {corrected} / {s} END)"
    )


def round_half_away(x: str, places: int = 2) -> Column:
    """Gold rule as a Column; ``x`` is SQL text, usually a column name.

    The expression is handed to Spark as one SQL string, so building it costs
    one call however often the formula repeats its input; callers round a
    value they have first materialized as a named column.
    """
    return F.expr(round_half_away_sql(x, places))


def round_column(name: str, places: int = 2) -> Column:
    """Gold rule applied to the column called ``name``."""
    return round_half_away(quote(name), places)


def _cents(col: Column) -> Column:
    """Whole cents when the value sits exactly on the cent grid, else NULL.

    ``rint`` (a JVM intrinsic, unlike ``round``'s decimal arithmetic) finds the
    nearest whole cent; the value is on the grid exactly when that cent, back
    in dollars, is the same double.
    """
    cents = F.rint(col * F.lit(100.0))
    return F.when(cents / F.lit(100.0) == col, cents.try_cast("bigint"))


def exact_parts(name: str, col: Column) -> list[Column]:
    """Plain aggregates from which an exact sum or mean of ``col`` is rebuilt.

    Four buffers per measure: the non-NULL count and the sums of whole cents, of other
    decimals and of the remaining doubles. Every part combines map-side.
    """
    cents = _cents(col)
    decimal = col.try_cast("decimal(26,10)")
    decimal = F.when(cents.isNull() & (decimal.cast("double") == col), decimal)
    rest = F.when(cents.isNull() & decimal.isNull(), col.cast("double"))
    return [part.alias(alias) for part, alias in zip((F.count(col), F.sum(cents), F.sum(decimal), F.sum(rest)), part_names(name))]


def part_names(name: str) -> list[str]:
    return [f"__{name}_{part}" for part in ("n", "cents", "decimals", "rest")]


def exact_total_sql(name: str) -> str:
    """SQL text rebuilding the exact sum from ``exact_parts(name, ...)``."""
    n, cents, decimals, rest = (quote(c) for c in part_names(name))
    dollars = f"coalesce(CAST({cents} AS DECIMAL(20,0)), 0) * CAST(0.01 AS DECIMAL(3,2))"
    exact = f"CAST({dollars} + coalesce({decimals}, 0) AS DOUBLE)"
    return f"(CASE WHEN {n} > 0 THEN {exact} + coalesce({rest}, CAST(0 AS DOUBLE)) END)"


def exact_mean_sql(name: str) -> str:
    """SQL text rebuilding the exact mean: exact sum over non-NULL count."""
    n = quote(part_names(name)[0])
    return f"(CASE WHEN {n} = 0 THEN CAST(NULL AS DOUBLE) ELSE {exact_total_sql(name)} / {n} END)"


def exact_total_from_parts(name: str) -> Column:
    return F.expr(exact_total_sql(name))


def exact_mean_from_parts(name: str) -> Column:
    return F.expr(exact_mean_sql(name))


def ratio(numerator: str, denominator: str, places: int = 4) -> Column:
    """Quotient of two columns (SQL text) rounded by the Gold rule; NULL over 0."""
    num = f"CAST({numerator} AS DOUBLE)"
    den = f"CAST({denominator} AS DOUBLE)"
    return round_half_away(f"(CASE WHEN {den} <> 0 THEN {num} / {den} END)", places)
