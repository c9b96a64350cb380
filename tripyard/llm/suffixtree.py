"""A probabilistic suffix tree over the bytes of words, kept as a table.

A context is the run of bytes before a symbol, back to the start of its word and at
most ``DEPTH`` long. Contexts and symbols are packed into one 64-bit number, the
symbol in the lowest byte. The number of a context with no symbol stands for what
falling back from it to the next shorter one costs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import discard, stored

DEPTH = 5
_SPACE = 32


def packed_contexts(words: pa.Array) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The word of each symbol; and for each context length, the symbols that have one and their packed numbers.

    A word's symbols are its bytes and a space as its end.
    """
    text = np.frombuffer((" " + " ".join(words.to_pylist()) + " ").encode(), np.uint8)
    text = np.maximum(text, 1).astype(np.int64)  # 0 stands for no byte
    spaces = np.flatnonzero(text == _SPACE)
    word = np.repeat(np.arange(len(words)), np.diff(spaces))
    reach = np.arange(1, len(text)) - np.repeat(spaces[:-1], np.diff(spaces))

    def lengths() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        packed = text[1:].copy()
        yield np.arange(len(packed)), packed.copy()
        for length in range(1, DEPTH + 1):
            has = np.flatnonzero(reach >= length)
            packed[has] |= text[has + 1 - length] << (8 * length)
            yield has, packed[has]

    return word, lengths()


def count_contexts(words: pa.Array, trains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers that scoring the words looks up, and how often those that train have them."""
    word, lengths = packed_contexts(words)
    found, counts = [], []
    for has, packed in lengths:
        values, places = np.unique(packed, return_inverse=True)
        contexts = np.unique(values & ~255)
        found += [values, contexts]
        counts += [np.bincount(places, trains[word[has]], len(values)).astype(np.int64), np.zeros(len(contexts), np.int64)]
    return np.concatenate(found), np.concatenate(counts)


def fit_tree(found: DataFrame, *, least_gain: float = 12.0, smoothing: float = 4.0) -> DataFrame:
    """Learn from how often (``n``) each ``packed`` context and symbol occurs.

    A context stays if its distribution diverges from that of the next shorter one by
    ``least_gain`` nats over all its occurrences, or if a longer context that stays
    needs it. Each distribution is smoothed towards the shorter one's. Returns the
    ``packed`` numbers that stay and the log10 probability ``log`` of each.
    """
    length = sum((F.col("packed") >= 1 << 8 * n).cast("int") for n in range(1, DEPTH + 1))
    found = found.withColumn("length", length).withColumn("context", F.shiftright("packed", 8))
    levels = []
    for length in range(DEPTH + 1):
        here = found.where(F.col("length") == length)
        here = here.join(here.groupBy("context").agg(F.sum("n").alias("total")), "context")
        if length:
            below = levels[-1].select(F.col("packed").alias("shorter"), F.col("chance").alias("below"))
            here = here.withColumn("shorter", F.col("packed").bitwiseAND((1 << 8 * length) - 1)).join(below, "shorter").drop("shorter")
            here = here.withColumn("chance", (F.col("n") + smoothing * F.col("below")) / (F.col("total") + smoothing))
        else:
            here = here.withColumn("below", F.lit(None).cast("double")).withColumn("chance", (F.col("n") + 1) / (F.col("total") + 256))
        levels.append(stored(here, "spelling-contexts"))
    entries = levels[0]
    for level in levels[1:]:
        entries = entries.unionByName(level)
    gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("below")))
    contexts = entries.groupBy("context", "length", "total").agg(gain.alias("gain"))
    endings = F.array(*(F.col("context").bitwiseAND((1 << 8 * n) - 1) for n in range(DEPTH + 1)))
    needed = contexts.where((F.col("gain") >= least_gain) | (F.col("length") == 0)).select(F.explode(endings).alias("context")).distinct()
    fallback = contexts.join(needed, "context").select(
        F.shiftleft("context", 8).alias("packed"), F.log10(smoothing / (F.col("total") + smoothing)).alias("log")
    )
    tree = stored(entries.join(needed, "context").select("packed", F.log10("chance").alias("log")).unionAll(fallback), "spelling-tree")
    discard(*levels)
    return tree


def spelling_scores(words: pa.Array, packed: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The log10 probability of each word, its end included, by the tree's numbers that occur in the words."""
    order = np.argsort(packed)
    table, logs = np.append(packed[order], np.iinfo(np.int64).max), np.append(logs[order], 0.0)
    word, lengths = packed_contexts(words)
    scores = np.zeros(len(word))
    waiting = np.ones(len(word), bool)
    for has, numbers in reversed(list(lengths)):
        open_ = waiting[has]
        has, numbers = has[open_], numbers[open_]
        places = np.searchsorted(table, numbers)
        known = table[places] == numbers
        scores[has[known]] += logs[places[known]]
        waiting[has[known]] = False
        missed, contexts = has[~known], numbers[~known] & ~255
        places = np.searchsorted(table, contexts)
        known = table[places] == contexts
        scores[missed[known]] += logs[places[known]]
    return np.bincount(word, np.where(waiting, scores - 6, scores), len(words))
