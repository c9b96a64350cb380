"""What words follow which runs of preceding words.

A context is the run of words before a symbol, back to the start of its text; a
text's symbols are its words and one end, which also stands for the start of the
next text.

The chance of a symbol after a context is its count less one, and what this leaves
over goes to the symbol's chance after the next shorter context. So nothing that
occurs once supports itself, and only runs that occur again need an entry. Since all
parts of such a run occur again too, longer runs are looked for among those only.

The texts lie in blocks. For each length of context, a block asks how often its runs
occur in the corpus. Its distinct runs travel as packed numbers, one row for each part
of the corpus's runs, and the answers come back in the same order. A run that occurs
again gets a number, and the next longer runs are pairs of such numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import discard, stored
from tripyard.llm.words import mix, release_memory

#: Words of the longest contexts.
DEPTH = 5
#: The blocks are shuffled in so many turns, so that copies of only some are on disk at a time.
_TURNS = 3
_ANSWERS = "block long, part long, about_runs boolean, data binary"


def packed(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, compressed byte by byte; small numbers take little room."""
    values = np.stack([np.ascontiguousarray(column).view(np.int64) for column in columns])
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1))
    return values.size.to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, columns: int) -> np.ndarray:
    """The columns that were ``packed``."""
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size * 8, codec="zstd"), np.uint8).reshape(columns, 8, size // columns)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[..., 0]


def dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order of the keys by part, and each part's slice of that order."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")
    bounds = np.concatenate(([0], np.cumsum(np.bincount(part, minlength=parts)))).tolist()
    return order, [(n, slice(start, end)) for n, (start, end) in enumerate(zip(bounds, bounds[1:])) if end > start]


def collected(answers: pa.Table, order: np.ndarray, columns: int) -> np.ndarray:
    """The answers of all parts, put back in the order of the keys that were ``dealt``."""
    found = np.zeros((columns, len(order)), np.int64)
    if len(answers):
        found[:, order] = np.concatenate([unpacked(data, columns) for data in answers.sort_by("part")["data"].to_pylist()], axis=1)
    return found


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and each key's place among them."""
    bits = len(keys).bit_length()
    if not len(keys) or int(keys.max()) >> (63 - bits):
        return np.unique(keys, return_inverse=True)
    keys = np.sort(keys << bits | np.arange(len(keys)))  # Sorting keys with their places is faster than sorting places by key.
    order, keys = keys & ((1 << bits) - 1), keys >> bits
    new = np.append(True, keys[1:] != keys[:-1])
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(new) - 1
    return keys[new], places


def _pair_keys(contexts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    return mix(mix(contexts) + shorter.astype(np.uint64))


class _Block:
    """The symbols of one block's texts, each with its longest run so far that occurs again.

    ``docs`` has each text's symbols, whether it is held out, and its score so far.
    ``places`` has each symbol's run as a place in the runs, or -1, behind the start of the first text.
    The runs have numbers, counts, and chances: that which longer contexts must
    beat, and that of the score.
    """

    def __init__(self, row: dict, length: int):
        self.sizes, held_out, scores = unpacked(row["docs"], 3)
        self.held_out, self.scores = held_out.astype(bool), scores.view(np.float64)
        self.places = unpacked(row["places"], 1)[0].astype(np.int32)
        self.numbers, self.counts, below, chances = unpacked(row["runs"], 4)
        self.below, self.chances = below.view(np.float64), chances.view(np.float64)
        self.contexts = self.places[:-1].copy()
        if length > 1:  # Nothing precedes the start of a text.
            self.contexts[np.cumsum(self.sizes[:-1])] = -1
            self.contexts[0] = -1

    def longer_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The symbols whose run may occur again with one more word, the run of each, and the two parts of each run."""
        symbols = np.flatnonzero((self.contexts >= 0) & (self.places[1:] >= 0))
        pairs = self.contexts[symbols].astype(np.int64) * len(self.numbers) + self.places[1:][symbols]
        pairs, runs = _distinct(pairs)
        return symbols, runs, pairs // max(1, len(self.numbers)), pairs % max(1, len(self.numbers))

    def add(self, logs: np.ndarray) -> None:
        """Add what each symbol contributes to the scores."""
        self.scores = self.scores + np.add.reduceat(logs, np.cumsum(self.sizes) - self.sizes)

    def packed_docs(self) -> bytes:
        return packed(self.sizes, self.held_out.astype(np.int64), self.scores)


def _ask_runs(length: int, parts: int):
    """How often each block's training texts have the runs of one more word, for each part of all runs."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row, length)
                symbols, runs, contexts, shorter = block.longer_runs()
                trains = np.repeat(~block.held_out, block.sizes)[symbols]
                counts = np.bincount(runs, trains, len(contexts)).astype(np.int64)
                asked = block.numbers[contexts], block.numbers[shorter], counts, block.below[shorter]
                order, slices = dealt(_pair_keys(*asked[:2]), parts)
                data = [packed(*(column[order[of_part]] for column in asked)) for _, of_part in slices]
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([part for part, _ in slices], pa.int64()), "block": pa.array([row["block"]] * len(data), pa.int64()),
                     "data": pa.array(data, pa.binary())}
                )
                del block, symbols, runs, contexts, shorter, trains, counts, asked, order
                release_memory()

    return ask


def _count_runs(parts: int):
    """Add up one part of the runs. The blocks get numbers and counts, and the parts of the contexts what follows those."""

    def count(key: tuple, asked: pa.Table) -> pa.Table:
        try:
            return added_up(key, asked)
        finally:
            release_memory()

    def added_up(key: tuple, asked: pa.Table) -> pa.Table:
        part = key[0].as_py()
        blocks, messages = asked["block"].to_pylist(), [unpacked(data, 4) for data in asked["data"].to_pylist()]
        ends = np.cumsum([message.shape[1] for message in messages])
        contexts, shorter, counts, below = np.concatenate(messages, axis=1)
        runs = np.asarray(pa.array(_pair_keys(contexts, shorter)).dictionary_encode().indices)
        first = np.zeros(runs.max() + 1, np.int64)
        first[runs[::-1]] = np.arange(len(runs))[::-1]
        counts = np.bincount(runs, counts, len(first)).astype(np.int64)
        again = counts > 1
        numbers = np.where(again, np.cumsum(again) * parts + part, 0)
        answers = [packed(numbers[some], np.where(again[some], counts[some], 0)) for some in np.split(runs, ends[:-1])]
        first, counts = first[again], counts[again]
        order, slices = dealt(mix(contexts[first]), parts)
        followed = [packed(*(column[order[some]] for column in (contexts[first], counts, below[first]))) for _, some in slices]
        return pa.table({
            "block": pa.array(blocks + [None] * len(slices), pa.int64()),
            "part": pa.array([part] * len(blocks) + [to for to, _ in slices], pa.int64()),
            "about_runs": pa.array([True] * (len(blocks) + len(slices))),
            "data": pa.array(answers + followed, pa.binary()),
        })

    return count


def _ask_contexts(parts: int):
    """The runs of each block, which may be contexts, for each part of all contexts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                numbers, counts, _, _ = unpacked(row["runs"], 4)
                order, slices = dealt(mix(numbers), parts)
                data = [packed(numbers[order[of_part]], counts[order[of_part]]) for _, of_part in slices]
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([part for part, _ in slices], pa.int64()), "block": pa.array([row["block"]] * len(data), pa.int64()),
                     "data": pa.array(data, pa.binary())}
                )

    return ask


def _judge_contexts(least_gain: float):
    """Tell the blocks how many different symbols follow each context that stays; 0 for the others."""

    def judge(key: tuple, rows: pa.Table) -> pa.Table:
        asks = rows.filter(rows["block"].is_valid())
        followed = [unpacked(data, 3) for data in rows.filter(rows["block"].is_null())["data"].to_pylist()]
        contexts, counts, below = np.concatenate(followed or [np.zeros((3, 0), np.int64)], axis=1)
        known, owners = np.unique(contexts, return_inverse=True)
        questions = [unpacked(data, 2) for data in asks["data"].to_pylist()]
        totals, found = np.ones(len(known) + 1, np.int64), []
        for numbers, of in questions:
            places = np.searchsorted(known, numbers)
            places[np.append(known, -1)[places] != numbers] = len(known)
            totals[places] = of
            found.append(places)
        totals = totals[:-1]
        once = totals - np.bincount(owners, counts, len(known)).astype(np.int64)
        kinds = once + np.bincount(owners, minlength=len(known))
        below = below.view(np.float64)
        chances = (counts - 1 + kinds[owners] * below) / totals[owners]
        gains = np.bincount(owners, counts * np.log(chances / below), len(known)) + once * np.log(kinds / totals)
        kinds = np.append(np.where(gains >= least_gain, kinds, 0), 0)
        return pa.table({
            "block": asks["block"], "part": asks["part"], "about_runs": pa.array([False] * len(asks)),
            "data": pa.array([packed(kinds[places]) for places in found], pa.binary()),
        })

    return judge


def _lengthen(length: int, parts: int):
    """Give a block's symbols the runs of one more word, and score those that no longer context can tell more about."""

    def lengthen(state: pa.Table, answers: pa.Table) -> pa.Table:
        try:
            return lengthened(state, answers) if len(state) else state
        finally:
            release_memory()

    def lengthened(state: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(state.select(["docs", "places", "runs"]).to_pylist()[0], length)
        symbols, runs, contexts, shorter = block.longer_runs()
        about_runs = answers["about_runs"] if len(answers) else pa.array([], pa.bool_())
        order, _ = dealt(_pair_keys(block.numbers[contexts], block.numbers[shorter]), parts)
        numbers, counts = collected(answers.filter(about_runs) if len(answers) else answers, order, 2)
        order, _ = dealt(mix(block.numbers), parts)
        kinds = collected(answers.filter(pc.invert(about_runs)) if len(answers) else answers, order, 1)[0]

        again, stays = counts > 0, kinds[contexts] > 0
        after = lambda chances: np.where(
            stays, (np.maximum(counts - 1, 0) + kinds[contexts] * chances[shorter]) / block.counts[contexts], chances[shorter]
        )
        below, chances = after(block.below), after(block.chances)
        has_run, has_context = block.places[1:] >= 0, block.contexts >= 0
        logs = np.zeros(len(has_run))
        left = np.log10(np.where(kinds > 0, kinds / np.maximum(block.counts, 1), 1))
        only = has_context & ~has_run
        logs[only] = left[block.contexts[only]]
        only = has_run & ~has_context
        logs[only] = np.log10(block.chances)[block.places[1:][only]]
        logs[symbols] = np.where(again, 0, np.log10(chances))[runs]
        block.add(logs)
        places = np.full(len(block.places), -1)
        places[1 + symbols] = np.where(again, np.cumsum(again) - 1, -1)[runs]
        columns = {
            "docs": block.packed_docs(), "places": packed(places),
            "runs": packed(numbers[again], counts[again], below[again], chances[again]),
        }
        for name, data in columns.items():
            state = state.set_column(state.schema.get_field_index(name), name, pa.array([data], pa.binary()))
        return state

    return lengthen


def recall_runs(blocks: DataFrame, parts: int, *, least_gain: float = 12.0) -> DataFrame:
    """Learn contexts of preceding words, and score each symbol after its longest known context.

    A context stays if its distribution diverges by ``least_gain`` nats, over all its
    occurrences, from that of the longest context that stays among its endings.
    Contexts have up to ``DEPTH`` words. ``blocks``, which ``stored`` returned, has one row for each
    block with the single symbols as its runs; the result has the same columns, with
    the runs of the last length. ``final_scores`` adds those that are still open.
    """
    schema, tables = blocks.schema, [blocks]
    for length in range(1, DEPTH + 1):
        asked = blocks.select("block", "docs", "places", "runs").mapInArrow(_ask_runs(length, parts), "part long, block long, data binary")
        counted = stored(asked.groupBy("part").applyInArrow(_count_runs(parts), _ANSWERS), "word-runs")
        contexts = blocks.select("block", "runs").mapInArrow(_ask_contexts(parts), "part long, block long, data binary")
        followed = counted.where("block is null").select("part", "block", "data")
        judged = stored(contexts.unionAll(followed).groupBy("part").applyInArrow(_judge_contexts(least_gain), _ANSWERS), "word-contexts")
        answers = counted.where("block is not null").unionAll(judged)
        longer = []
        for turn in range(_TURNS):
            some, about = (table.where(F.pmod(F.xxhash64("block"), F.lit(_TURNS)) == turn).groupBy("block") for table in (blocks, answers))
            longer.append(stored(some.cogroup(about).applyInArrow(_lengthen(length, parts), schema), "word-blocks"))
        discard(*tables, counted, judged)
        tables, blocks = longer, reduce(DataFrame.unionAll, longer)
    return blocks


def final_scores(row: dict) -> np.ndarray:
    """The log10 probability of each text of a block."""
    block = _Block(row, 1)
    block.add(np.append(np.log10(block.chances), 0)[block.places[1:]])
    return block.scores
