"""Grouped reports with exact money measures.

``summarize`` runs one grouped aggregate holding only counts and sums, then a
projection that rebuilds each exact sum or mean and applies the Gold rounding.
The aggregate is split into partial (per task, before the shuffle) and final
steps by Spark, so only one small buffer per group and task crosses the
network whatever the group's size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.rounding import (
    exact_mean_sql,
    exact_parts,
    exact_total_sql,
    part_names,
    quote,
    round_half_away,
)


@dataclass(frozen=True)
class Measure:
    """One output column of a report.

    kind is ``"sum"`` or ``"mean"`` (exact, then rounded to ``places``;
    ``places=None`` leaves it unrounded), or ``"agg"`` for any aggregate
    Column passed as ``column``.
    """

    name: str
    kind: str
    column: Column
    places: int | None = 2


def total(name: str, column: Column, places: int | None = 2) -> Measure:
    return Measure(name, "sum", column, places)


def mean(name: str, column: Column, places: int | None = 2) -> Measure:
    return Measure(name, "mean", column, places)


def agg(name: str, column: Column) -> Measure:
    return Measure(name, "agg", column, None)


def rows(name: str) -> Measure:
    return Measure(name, "agg", F.count(F.lit(1)), None)


def summarize(df: DataFrame, keys: list, measures: list[Measure]) -> DataFrame:
    """Group ``df`` by ``keys`` and compute ``measures`` in one aggregate.

    Three steps: the aggregate (counts and sums only), a projection rebuilding
    each exact value from its parts, and a projection applying the rounding.
    """
    aggs: list[Column] = []
    raw: list[tuple[str, str]] = []
    seen: dict[str, str] = {}
    parts: set[str] = set()
    for i, m in enumerate(measures):
        if m.kind == "agg":
            aggs.append(m.column.alias(m.name))
            continue
        # measures on the same column share their parts (sum and mean of x)
        token = f"m{i}"
        expr_key = str(m.column)
        if expr_key in seen:
            token = seen[expr_key]
        else:
            seen[expr_key] = token
            aggs.extend(exact_parts(token, m.column))
            parts.update(part_names(token))
        raw.append((m.name, exact_total_sql(token) if m.kind == "sum" else exact_mean_sql(token)))
    grouped = df.groupBy(*keys).agg(*aggs)
    key_cols = grouped.columns[: len(keys)]
    rebuilt = grouped.select(
        *[F.col(c) for c in grouped.columns if c not in parts],
        *[F.expr(text).alias(f"__raw_{name}") for name, text in raw],
    )
    finals = []
    for m in measures:
        if m.kind == "agg":
            finals.append(F.col(m.name))
        elif m.places is None:
            finals.append(F.col(f"__raw_{m.name}").alias(m.name))
        else:
            finals.append(round_half_away(quote(f"__raw_{m.name}"), m.places).alias(m.name))
    return rebuilt.select(*[F.col(c) for c in key_cols], *finals)
