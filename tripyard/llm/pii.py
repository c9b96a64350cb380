"""Personal data in texts: candidate spans, judged by boosted trees, and redaction.

Generators propose spans in two tiers. Well-formed addresses and numbers (email,
IP, card, phone) count as found once their own checks hold. Looser patterns
propose keys, tokens and grouped digits, which overlap with each other and with
harmless text; trees over the span's format and the words before it score those,
and a threshold calibrated for precision selects them.

Everything is an expression over the text column: no Python runs on the workers,
no row leaves its task, and texts of any number of spans keep their order.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.boosting import as_column, calibrated_limit, evaluate, fit_trees
from tripyard.llm.tables import read_table

_LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive and anchored, so that long runs of digits or letters cost one reading each.
CERTAIN = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
POSSIBLE = {
    "secret": r"(?<![A-Za-z0-9_])(?=[A-Za-z0-9_=:/+-]{8})(?=[A-Za-z_=:/+-]{0,40}[0-9])[A-Za-z0-9_]++(?:[=:][A-Za-z0-9_/+-]++)?",
    "number": r"(?<![0-9.-])\(?[0-9]{3,4}\)?[ .-][0-9]{2,4}[ .-][0-9]{4}(?![0-9])",
}
_HINTS = {
    "secret": r"(?i)(?:password|passwd|pwd|secret|token|api.?key|credential|akia)",
    "number": r"(?i)(?:phone|call|tel|ssn|social|mobile|passport|account)",
}
_KINDS = [*CERTAIN, *POSSIBLE]
_CONTEXT = 24
_PIECE = 256
#: Four numbers of at most 255, with any number of leading zeros.
_BYTES = r"^(?:0*+(?:(?<=0)|25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]?)(?:\.|$)){4}$"
_SPAN = "array<struct<start: int, rank: int, end: int, kind: string, value: string, before: string>>"


def _scan(
    items: Column, state: Column, output: str, step: Callable[[Column, Column], tuple[Column, Column]],
    enter: Callable[[Column, Column], Column] = lambda state, piece: state,
) -> Column:
    """Fold over an array and keep what each step puts out.

    ``step`` turns a state and an item into the next state and an array of outputs, whose
    type is ``output``. Outputs gather in pieces: appending to one long array would copy
    it each time. ``enter`` makes the state ready for the next piece of the array.
    """
    nothing = F.array().cast(output)

    def fold(done: Column, item: Column) -> Column:
        following, outputs = step(done["state"], item)
        return F.struct(following.alias("state"), F.concat(done["kept"], outputs).alias("kept"))

    def over(every: Column) -> Column:
        def piece(done: Column, number: Column) -> Column:
            values = F.slice(every, number * _PIECE + 1, F.lit(_PIECE))
            return F.aggregate(
                values, F.struct(enter(done["state"], values).alias("state"), nothing.alias("kept")), fold,
                lambda last: F.struct(last["state"].alias("state"), F.concat(done["pieces"], F.array(last["kept"])).alias("pieces")),
            )

        numbers = F.sequence(F.lit(0), F.floor(F.size(every) / _PIECE).cast("int"))
        start = F.struct(state.alias("state"), F.array().cast(f"array<{output}>").alias("pieces"))
        return F.aggregate(numbers, start, piece, lambda done: F.flatten(done["pieces"]))

    return F.transform(F.array(items), over)[0]  # So that the items are computed once.


def _found(text: Column, kind: str, pattern: str) -> Column:
    """Spans of a pattern's matches, from the left and without overlap, in code points."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    nothing = F.array().cast(_SPAN)

    def add(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["before"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(_KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
            part["value"].alias("value"), F.substring(part["before"], -_CONTEXT, _CONTEXT).alias("before"),
        )
        return end, F.when(part["value"].isNull(), nothing).otherwise(F.array(span))

    return F.when(text.rlike(pattern), _scan(parts, F.lit(0), _SPAN, add)).otherwise(nothing)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(span: Column) -> Column:
    """The check of a certain kind's own format."""
    digits = _digits(span["value"])
    return (
        F.when(span["kind"] == "ip", span["value"].rlike(_BYTES))
        .when(span["kind"] == "card", F.length(digits).between(12, 19) & _passes_luhn(digits))
        .when(span["kind"] == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _features(span: Column) -> list[Column]:
    """What the trees see of a possible span: its format and the words before it."""
    value = span["value"]
    count = lambda characters: F.length(F.regexp_replace(value, f"[^{characters}]", "")).cast("double")
    context = F.concat(span["before"], value)
    return [
        F.length(value).cast("double"), count("0-9"), count("A-Z"), count("a-z"), count("=:"), count(" .()-"),
        (span["kind"] == "number").cast("double"),
        *(context.rlike(hint).cast("double") for hint in _HINTS.values()),
    ]


def made_up_examples(seed: int = 5, repeats: int = 30) -> list[tuple[str, bool]]:
    """Invented texts that end in a possible span, and whether it is private."""
    pick = random.Random(seed)
    some = lambda characters, n: "".join(pick.choice(characters) for _ in range(n))
    hexadecimal, upper = "0123456789abcdef", string.ascii_uppercase + string.digits
    group = lambda: f"{some('23456789', 3)}-{some(string.digits, 3)}-{some(string.digits, 4)}"
    private = [
        lambda: f"the password={some(hexadecimal, pick.randint(8, 24))}1",
        lambda: f"my pwd:{some(string.ascii_letters, 8)}{some(string.digits, 3)}",
        lambda: f"use api_key={some(upper, 24)}7", lambda: f"with secret={some(hexadecimal, 32)}0",
        lambda: f"keys AKIA{some(upper, 15)}4", lambda: f"see token:{some(string.ascii_letters + string.digits, 30)}9",
        lambda: f"call me at {group()}", lambda: f"phone {group()}", lambda: f"ssn {some(string.digits, 3)}-{some(string.digits, 2)}-{some(string.digits, 4)}",
    ]
    harmless = [
        lambda: f"in the year {pick.randint(1500, 2100)}", lambda: f"see page={pick.randint(1, 900)}",
        lambda: f"at {pick.randint(10, 23)}:{pick.randint(10, 59)}", lambda: f"commit {some(hexadecimal, 7)}3",
        lambda: f"model X{some(string.digits, 3)}", lambda: f"size {some(string.digits, 3)}x{some(string.digits, 3)}",
        lambda: f"about {some('123456789', 5)}", lambda: f"part {group()}", lambda: f"the {some(string.ascii_lowercase, 9)}2",
        lambda: f"section {some(string.digits, 3)} {some(string.digits, 3)} {some(string.digits, 4)}",
    ]
    return [(make(), truth) for _ in range(repeats) for makers, truth in ((private, True), (harmless, False)) for make in makers]


def fit_judge(spark: SparkSession, examples: list[tuple[str, bool]], *, precision: float = 0.98) -> tuple[list, float]:
    """Trees that score possible spans, and the score from which they count as private.

    Two thirds of the examples grow the trees; the rest calibrate the threshold.
    """
    rows = spark.createDataFrame(examples, "text string, private boolean")
    spans = F.concat(*(_found(F.col("text"), kind, pattern) for kind, pattern in POSSIBLE.items()))
    seen = rows.select("private", F.explode(spans).alias("span")).select("private", F.array(*_features(F.col("span"))).alias("x")).collect()
    features, target = np.array([row.x for row in seen]), np.array([row.private for row in seen], float)
    grown = np.arange(len(target)) % 3 > 0
    trees = fit_trees(features[grown], target[grown])
    scores = np.array([sum(evaluate(tree, row) for tree in trees) for row in features[~grown]])
    return trees, calibrated_limit(scores, target[~grown], precision)


def find_personal_data(docs: DataFrame, *, text_col: str = "text", into: str = "spans", precision: float = 0.98) -> DataFrame:
    """Add an array column of spans: ``start``, ``end``, ``kind`` and ``value``, by start.

    Positions count code points; the end is exclusive. Spans of different kinds may
    overlap. Null and empty texts have none.
    """
    trees, limit = fit_judge(docs.sparkSession, made_up_examples(), precision=precision)
    text = F.coalesce(F.col(text_col), F.lit(""))
    certain = (F.filter(_found(text, kind, pattern), _holds) for kind, pattern in CERTAIN.items())
    possible = (
        F.filter(_found(text, kind, pattern), lambda span: as_column(trees, _features(span)) >= limit)
        for kind, pattern in POSSIBLE.items()
    )
    return docs.withColumn(into, F.sort_array(F.concat(*certain, *possible)))


def redact(docs: DataFrame, *, text_col: str = "text", precision: float = 0.98) -> DataFrame:
    """Put ``[KIND]`` in place of personal data; overlapping spans share the first one's label.

    Texts without personal data stay as they are, null and empty ones included.
    """
    found = find_personal_data(docs, text_col=text_col, into="__spans", precision=precision)
    text = F.col(text_col)

    def state(at: Column, start: Column, stretch: Column) -> Column:
        return F.struct(at.alias("at"), start.alias("start"), stretch.alias("stretch"))

    def enter(now: Column, spans: Column) -> Column:
        """Cut out the stretch that some spans lie in: finding a place in a text means counting from its start."""
        end = F.coalesce(F.array_max(F.transform(spans, lambda span: span["end"])), now["at"])
        return state(now["at"], now["at"], F.substring(text, now["at"] + 1, end - now["at"]))

    def add(now: Column, span: Column) -> tuple[Column, Column]:
        before = F.substring(now["stretch"], now["at"] - now["start"] + 1, span["start"] - now["at"])
        label = F.concat(before, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        labels = F.when(span["start"] >= now["at"], F.array(label)).otherwise(F.array().cast("array<string>"))
        return state(F.greatest(now["at"], span["end"]), now["start"], now["stretch"]), labels

    parts = _scan(F.col("__spans"), state(F.lit(0), F.lit(0), F.lit("")), "array<string>", add, enter)
    rest = F.substring(text, F.array_max(F.transform("__spans", lambda span: span["end"])) + 1, F.length(text))
    redacted = F.concat(F.array_join(parts, ""), rest)
    return found.withColumn(text_col, F.when(F.size("__spans") > 0, redacted).otherwise(text)).drop("__spans")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts of the certain kinds."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda span: span["rank"] < len(CERTAIN))
    counts = [_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in CERTAIN]
    return found.select("doc_id", *counts, F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
