"""Repair of damaged conversations by their lightest derivation.

A chat must run system (optional), user, assistant, user, assistant and so on. A repair
keeps, deletes or re-roles each row and inserts empty ones. "The first ``i`` rows are
repaired and the result ends in this role" is an item; an edit deduces one item from
another at a cost. An agenda pops the lightest item first, as in Knuth's generalisation
of Dijkstra's algorithm, until the whole conversation is derived. Values are compared by
cost, then by the letters of their edits. No edit makes a value lighter, so a popped item
is final.

Rows are sorted over the whole cluster and cut into parts of bounded size. Nearly every
conversation lies in one part and is repaired on the spot. Of one that doesn't, each part
yields its lightest edits between any two roles, and the same agenda then runs over parts.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tripyard.llm.tables import stored
from tripyard.llm.workers import prepare_workers

KEEP, REROLE, DELETE, INSERT = "KRDI"
_COSTS = {KEEP: 0, REROLE: 3, INSERT: 3, DELETE: 4}
_TRUNCATED_COST = 3
_SPACES = " \t\n\v\f\r"

#: What a repaired conversation can end in: nothing, a system row, a user row or an assistant row.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_STATES = NOTHING, SYSTEM, USER, ASSISTANT
_FOLLOWING = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_COMPLETE = NOTHING, ASSISTANT

Item = tuple[int, int]  # rows or parts done, and what the result ends in
Value = tuple[int, str]  # cost and edits


def lightest_derivations(start: Item, deductions: Callable[[Item], Iterable[tuple[Item, Value]]]) -> dict[Item, Value]:
    """The lightest value of every item that can be deduced from ``start``.

    Of items with equal costs, the one with fewer rows done is popped first: an edit
    costs something or finishes a row, so nothing lighter can turn up later.
    """
    final: dict[Item, Value] = {}
    agenda = [(0, start[0], "", start[1])]
    while agenda:
        cost, done, edits, state = heapq.heappop(agenda)
        if (done, state) in final:
            continue
        final[done, state] = cost, edits
        for (then, following), (added, letters) in deductions((done, state)):
            if (then, following) not in final:
                heapq.heappush(agenda, (cost + added, then, edits + letters, following))
    return final


def row_faults(rows: list[tuple[str, str]], repeated: Iterable[int] = ()) -> list[str]:
    """Each row's first fault: blank, duplicate, truncated or none (an empty string).

    ``repeated`` are the places of rows that repeat one of an earlier part.
    """
    seen, repeated, faults = set(), set(repeated), []
    for place, row in enumerate(rows):
        text = row[1].rstrip(_SPACES)
        if not text:
            faults.append("blank")
        elif place in repeated or row in seen:
            faults.append("duplicate")
        else:
            faults.append("" if text[-1] in ".!?" else "truncated")
        seen.add(row)
    return faults


def row_deductions(rows: list[tuple[str, str]], faults: list[str]) -> Callable[[Item], Iterator[tuple[Item, Value]]]:
    """The edits that lead on from an item of these rows."""

    def deduce(item: Item) -> Iterator[tuple[Item, Value]]:
        done, state = item
        made = ASSISTANT if state == USER else USER
        yield (done, made), (_COSTS[INSERT], INSERT)
        if done == len(rows):
            return
        yield (done + 1, state), (_COSTS[DELETE], DELETE)
        if faults[done] in ("blank", "duplicate"):
            return
        extra = _TRUNCATED_COST if faults[done] else 0
        yield (done + 1, made), (_COSTS[REROLE] + extra, REROLE)
        kept = _FOLLOWING[state].get(rows[done][0][:1])
        if kept is not None:
            yield (done + 1, kept), (_COSTS[KEEP] + extra, KEEP)

    return deduce


def apply_edits(rows: list[tuple[str, str]], edits: str, state: int = NOTHING) -> list[tuple[str, str]]:
    """The rows after a derivation's edits; ``state`` is what stands before them."""
    repaired, waiting = [], iter(rows)
    for edit in edits:
        role, text = (None, "") if edit == INSERT else next(waiting)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if state == USER else "user"
        state = _FOLLOWING[state][role[:1]]
        repaired.append((role, text))
    return repaired


def _illegal(initials: list[str]) -> int:
    return sum(first + second not in ("su", "ua", "au") for first, second in zip(initials, initials[1:]))


def _missing(turns: list[int | None]) -> int:
    """Numbers left out of sorted turns; null turns don't count."""
    known = [turn for turn in turns if turn is not None]
    return sum(max(0, later - earlier - 1) for earlier, later in zip(known, known[1:]))


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_MESSAGES = "messages array<struct<role: string, text: string>>"


def _report(rows: list[tuple[str, str]], turns: list[int | None], faults: list[str]) -> dict:
    counts = {fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")}
    return {"gaps": _missing(turns), **counts, "illegal": _illegal([role[:1] for role, _ in rows])}


def _messages(rows: list[tuple[str, str]]) -> list[dict]:
    return [{"role": role, "text": text} for role, text in rows]


def _parts(turns: DataFrame, part_rows: int) -> DataFrame:
    """Sorted rows in parts. A part that surely holds a whole conversation is repaired at once."""
    schema = f"conversation {turns.schema['conversation'].dataType.simpleString()}, part long, whole boolean, turns array<long>, {_REPORT}, {_MESSAGES}"
    ordered = [F.col(name).asc_nulls_first() for name in ("conversation", "turn", "role", "text")]
    sorted_turns = turns.repartitionByRange(*ordered).sortWithinPartitions(*ordered)
    arrow_schema = to_arrow_schema(turns.sparkSession.createDataFrame([], schema).schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def part(held: list[dict], whole: bool) -> dict:
            nonlocal number
            number += 1
            rows, numbers = [(row["role"], row["text"]) for row in held], [row["turn"] for row in held]
            made = {"conversation": held[0]["conversation"], "part": number, "whole": whole, "turns": numbers, "messages": _messages(rows)}
            if whole:
                faults = row_faults(rows)
                final = lightest_derivations((0, NOTHING), row_deductions(rows, faults))
                cost, audit = min(final[len(rows), state] for state in _COMPLETE if (len(rows), state) in final)
                made |= _report(rows, numbers, faults) | {"cost": cost, "audit": audit, "messages": _messages(apply_edits(rows, audit))}
            return made

        held, starts_here = [], False  # The first conversation may have begun in the task before.
        for batch in batches:
            made = []
            for row in batch.to_pylist():
                if held and row["conversation"] != held[0]["conversation"]:
                    made.append(part(held, whole=starts_here))
                    held, starts_here = [], True
                elif len(held) == part_rows:
                    made.append(part(held, whole=False))
                    held, starts_here = [], False
                held.append(row)
            if made:
                yield pa.RecordBatch.from_pylist(made, arrow_schema)
        if held:
            yield pa.RecordBatch.from_pylist([part(held, whole=False)], arrow_schema)

    return stored(sorted_turns.mapInArrow(cut, schema), "conversation-parts")


def _repeats(split: DataFrame) -> DataFrame:
    """Places in each part that repeat a row of the same conversation, whichever part it is in."""
    rows = split.select(F.struct("conversation").alias("whose"), "part", F.posexplode("messages").alias("place", "row"))
    at = F.struct("part", "place")
    first = rows.groupBy("whose", "row").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(first, ["whose", "row"]).where(at != F.col("first")).groupBy("part").agg(F.collect_list("place").alias("repeated"))


def _between_roles(split: DataFrame) -> DataFrame:
    """Each part's own counts, and its lightest edits from any role before it to any role at its end."""
    schema = f"""conversation {split.schema['conversation'].dataType.simpleString()}, part long, first_turn long, last_turn long,
        first_role string, last_role string, {_REPORT}, edits array<struct<before: int, after: int, cost: long, audit: string>>"""
    arrow_schema = to_arrow_schema(split.sparkSession.createDataFrame([], schema).schema)

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows = [(row["role"], row["text"]) for row in part["messages"]]
                known = [turn for turn in part["turns"] if turn is not None] or [None]
                faults = row_faults(rows, part["repeated"] or ())
                edits = [
                    {"before": before, "after": after, "cost": cost, "audit": audit}
                    for before in _STATES
                    for (done, after), (cost, audit) in lightest_derivations((0, before), row_deductions(rows, faults)).items()
                    if done == len(rows)
                ]
                ends = {"first_turn": known[0], "last_turn": known[-1], "first_role": rows[0][0][:1], "last_role": rows[-1][0][:1]}
                yield pa.RecordBatch.from_pylist(
                    [{key: part[key] for key in ("conversation", "part")} | ends | _report(rows, part["turns"], faults) | {"edits": edits}], arrow_schema
                )

    return split.join(_repeats(split), "part", "left").select("conversation", "part", "turns", "messages", "repeated").mapInArrow(derive, schema)


def _joined(between: DataFrame) -> DataFrame:
    """Choose each part's edits so that the whole conversation is repaired at the least cost."""
    schema = f"part long, before int, {_REPORT}"
    arrow_schema = to_arrow_schema(between.sparkSession.createDataFrame([], schema).schema)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        for _, group in groupby(parts, key=lambda part: part["conversation"]):
            group = list(group)
            steps = [{state: [] for state in _STATES} for _ in group]
            for step, part in zip(steps, group):
                for edit in part["edits"]:
                    step[edit["before"]].append((edit["after"], (edit["cost"], edit["audit"])))

            def deduce(item: Item) -> Iterator[tuple[Item, Value]]:
                done, state = item
                for after, value in steps[done][state] if done < len(group) else ():
                    yield (done + 1, after), value

            final = lightest_derivations((0, NOTHING), deduce)
            (_, audit), state = min((final[len(group), state], state) for state in _COMPLETE if (len(group), state) in final)
            chosen = []
            for place in reversed(range(len(group))):  # Back along the edits that make up the audit.
                before, cost, own = next(
                    (before, cost, letters) for before in _STATES for after, (cost, letters) in steps[place][before]
                    if after == state and (place, before) in final and final[place, before][1] + letters == audit
                )
                report = {key: group[place][key] for key in ("part", "gaps", "blank", "duplicate", "truncated", "illegal")}
                if place:
                    earlier, later = group[place - 1], group[place]
                    report["gaps"] += _missing([earlier["last_turn"], later["first_turn"]])
                    report["illegal"] += _illegal([earlier["last_role"], later["first_role"]])
                chosen.append(report | {"before": before, "cost": cost, "audit": own})
                audit, state = final[place, before][1], before
            yield pa.RecordBatch.from_pylist(chosen, arrow_schema)

    return between.repartition("conversation").sortWithinPartitions("conversation", "part").mapInArrow(choose, schema)


def repair_conversations(
    turns: DataFrame, *, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text", part_rows: int = 500,
) -> DataFrame:
    """Repaired conversations, in parts: one row for most, several for very long ones.

    Columns: ``conversation``; ``part``, which orders a conversation's parts; ``messages``,
    the repaired rows; ``audit``, a letter for each edit (keep K, re-role R, delete D,
    insert I); ``cost``; and the faults found: ``gaps`` in the turn numbers, ``blank``,
    ``duplicate`` and ``truncated`` rows, and ``illegal`` successions of roles. Counts and
    costs of parts add up, audits and messages join in order.

    Rows are taken by turn, null turns first; rows of equal turns by role and text. Null
    roles and texts count as one space, and rows without a conversation id are one
    conversation. Other columns are ignored.
    """
    spark = turns.sparkSession
    prepare_workers(spark)
    named = turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
        *(F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(alias) for name, alias in ((role_col, "role"), (text_col, "text"))),
    )
    parts = _parts(named, part_rows)
    split = parts.where(~F.col("whole")).select("conversation", "part", "turns", "messages")
    chosen = _joined(_between_roles(split))

    @F.arrow_udf(_MESSAGES.removeprefix("messages "))
    def repaired(messages: pa.Array, audits: pa.Array, before: pa.Array) -> pa.Array:
        done = [
            _messages(apply_edits([(row["role"], row["text"]) for row in rows], audit, state))
            for rows, audit, state in zip(messages.to_pylist(), audits.to_pylist(), before.to_pylist())
        ]
        return pa.array(done, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    mended = split.join(chosen, "part").withColumn("messages", repaired("messages", "audit", "before"))
    names = ["conversation", "part", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "messages"]
    return parts.where("whole").select(*names).unionByName(mended.select(*names))


def conversation_digests(repaired: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """One row for each repaired conversation: its faults, cost, audit and a hash of the result.

    The hash is the SHA-256 of the lines ``role:text``. It needs a conversation's text in
    one place, as any hash of a whole does.
    """
    lines = F.array_join(F.transform("messages", lambda row: F.concat(row["role"], F.lit(":"), row["text"])), "\n")
    pieces = repaired.withColumn("lines", F.when(F.size("messages") > 0, lines)).drop("messages")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    ordered = F.array_sort(F.collect_list(F.struct("part", "audit", "lines")))
    together = pieces.groupBy("conversation").agg(*(F.sum(name).alias(name) for name in counts), ordered.alias("pieces"))
    return together.select(
        F.col("conversation").alias(conversation_col), *counts, F.array_join("pieces.audit", "").alias("audit"),
        F.sha2(F.array_join("pieces.lines", "\n"), 256).alias("repaired_sha256"),
    )
