"""Benchmark decontamination with a generalised suffix automaton.

The normalised test items become one automaton over words. Each document is
streamed through it once, tracking the longest run of words that ends at the
current word and occurs in some item. A run of ``window`` words is a hit; an
item shorter than that is a hit as a whole.

Items are read in blocks of a bounded number of words, so neither the driver nor
an executor ever holds more than one block's automaton.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table
from tripyard.llm.words import ALPHANUMERIC, Vocabulary, hash_words, in_slices
from tripyard.llm.workers import prepare_workers

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_MATCH_TYPE = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: long, end: long>>, cleaned: string>"


class SuffixAutomaton:
    """All word runs of a set of items, with the items each run occurs in."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, set[str]] = {}
        whole: dict[int, set[str]] = {}
        for item, words in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = self._extend(state, word)
                if n >= window:
                    ends.setdefault(state, set()).add(item)
            if 0 < len(words) < window:
                whole.setdefault(state, set()).add(item)
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):  # an item with a run also has the run's suffixes
            if state in ends and self.length[self.link[state]] >= window:
                ends.setdefault(self.link[state], set()).update(ends[state])
        #: For each state: the items with the last ``window`` words of its runs.
        self.windows: list[frozenset[str] | None] = [None] * len(self.next)
        #: For each state: short items that end its runs, as (words, items).
        self.short: list[tuple] = [()] * len(self.next)
        for state in order:
            parent = self.link[state]
            if self.length[state] >= window:
                self.windows[state] = self.windows[parent] or frozenset(ends.get(state, ()))
            own = ((self.length[state], frozenset(whole[state])),) if state in whole else ()
            self.short[state] = own + self.short[parent]

    def _extend(self, last: int, word: int) -> int:
        """Add a word after the run at ``last``; return the state of the longer run."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._add({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            fits = self.length[target] == self.length[at] + 1
            self.link[state] = target if fits else self._split(at, word, target)
        return state

    def _split(self, at: int, word: int, target: int) -> int:
        copy = self._add(dict(self.next[target]), self.length[at] + 1, self.link[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _add(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, frozenset[str]]]:
        """(start, end, items) of each window or short item found in the words."""
        state = matched = 0
        for n, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            if matched >= self.window:
                yield n - self.window, n, self.windows[state]
            for length, items in self.short[state]:
                if length <= matched:
                    yield n - length, n, items


class _Matcher:
    """One block's automaton, reading whole Arrow batches of texts."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        hashes, offsets = hash_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        self.words = Vocabulary(hashes)
        numbers = self.words.numbers(hashes)
        runs = [numbers[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
        self.shortest = min([window, *(len(run) for run in runs if run)])
        self.automaton = SuffixAutomaton([(item, run) for (item, _), run in zip(items, runs)], window)

    def match(self, texts: pa.Array, earlier: pa.Array) -> pa.Array:
        hashes, offsets = hash_words(texts, ALPHANUMERIC)
        places, numbers = self.words.find(hashes)
        # Only unbroken runs of item words within one text can hold a hit.
        rows = np.searchsorted(offsets, places, "right") - 1
        cuts = np.flatnonzero((np.diff(places) != 1) | (np.diff(rows) != 0)) + 1
        starts = np.concatenate(([0], cuts)) if len(places) else cuts
        ends = np.append(cuts, len(places)) if len(places) else cuts
        found: dict[int, tuple[set, set]] = {}
        for a, b in zip(starts, ends):
            if b - a >= self.shortest:
                row = int(rows[a])
                base = int(places[a] - offsets[row])
                for start, end, items in self.automaton.hits(numbers[a:b].tolist()):
                    spans, seen = found.setdefault(row, (set(), set()))
                    spans.add((base + start, base + end))
                    seen.update(items)
        counts = np.diff(offsets).tolist()
        return pa.array([
            self._result(texts, row, counts[row], found.get(row), before.as_py())
            for row, before in enumerate(earlier)
        ], pa.struct([
            ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("cleaned", pa.string()),
        ]))

    @staticmethod
    def _result(texts: pa.Array, row: int, n_words: int, found, before: dict | None) -> dict:
        if before and not found:
            return before
        spans, items = found or ((), ())
        if before:
            spans = {*spans, *((s["start"], s["end"]) for s in before["spans"])}
            items = {*items, *before["items"]}
        merged: list[list[int]] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        return {
            "n_words": n_words,
            "n_hit": sum(end - start for start, end in merged),
            "items": sorted(items),
            "spans": [{"start": start, "end": end} for start, end in merged],
            "cleaned": _without(texts[row].as_py(), merged) if merged else None,
        }


def _without(text: str, spans: list[list[int]]) -> str:
    """The text without the given runs of words, and one space in place of each."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]].rstrip(" "))
        at = places[end - 1][1]
    return " ".join([*kept, text[at:].lstrip(" ")]).strip(" ")


def _matching(matcher: Broadcast):
    """Column function that adds one block's hits to those of earlier blocks."""

    @F.arrow_udf(_MATCH_TYPE)
    def match(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        parts, at = [], 0
        for part in in_slices(texts):
            parts.append(matcher.value.match(part, earlier.slice(at, len(part))))
            at += len(part)
        return pa.concat_arrays(parts)

    return match.asNondeterministic()  # else a filter on the result matches every text a second time


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    rows = benchmark.where(F.col(text_col).isNotNull()).select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), text_col)
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def match_benchmark(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window: int = 13, block_chars: int = 10_000_000, into: str = "overlap",
) -> DataFrame:
    """Add a struct column ``into`` that says where benchmark items occur in each text.

    Its fields: ``n_words``; ``n_hit``, the words inside a hit; ``items``, the ids
    (as strings, sorted) of the items that hit; ``spans``, the merged hits as word
    positions; ``cleaned``, the text without them, null where nothing hit. Null and
    empty texts have no words. Items without text are left out, and an item without
    an id goes by the empty string. Every row and column of ``docs`` stays.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    matched = docs.withColumn(into, F.lit(None).cast(_MATCH_TYPE))
    for number, block in enumerate(_blocks(benchmark, item_col, item_text_col, block_chars)):
        shared = spark.sparkContext.broadcast(_Matcher(block, window))
        if number:  # one automaton at a time
            matched = matched.checkpoint()
        matched = matched.withColumn(into, _matching(shared)(text_col, into))
    return matched


def over_coverage(overlap: str, max_coverage: float) -> F.Column:
    """Whether hits make up at least the given share of the words."""
    hit, words = F.col(f"{overlap}.n_hit"), F.col(f"{overlap}.n_words")
    return (hit > 0) & (hit / words >= max_coverage)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", window: int = 13, max_coverage: float = 0.05,
) -> DataFrame:
    """Drop documents whose hits reach ``max_coverage``; cut the hits out of the others.

    The result has the columns of ``docs``. Clean documents stay as they are,
    empty and null texts included.
    """
    matched = match_benchmark(docs, benchmark, text_col=text_col, window=window, into="__overlap")
    kept = matched.where(~over_coverage("__overlap", max_coverage))
    return kept.withColumn(text_col, F.coalesce("__overlap.cleaned", text_col)).drop("__overlap")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document overlaps with the benchmark's items, and whether that is too much."""
    matched = match_benchmark(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark")
    )
    return matched.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
        over_coverage("overlap", 0.05).alias("contaminated"),
    )
