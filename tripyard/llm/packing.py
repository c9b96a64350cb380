"""Packing token sequences under several limits at once.

Each sequence has room for a number of tokens, of segments and of tokens that bear
loss. The next example to place is the one whose demands point most along the room
that is left (the largest dot product), so a sequence runs out of all three at about
the same time. Where examples may be cut, the remaining room is filled with the
start of one; the last sequences of a task then shrink to powers of two, which need
no padding.

Every task packs its own rows as they stream by, holding a bounded pool of examples.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table
from tripyard.llm.words import in_slices
from tripyard.llm.workers import prepare_workers

_WORDS_AT_ONCE = 2_000
#: Stands between words that are encoded together. Byte-level tokenizers have one id for it.
_MARK = "\x01"
#: How some tokenizers normalize and part a text. Letters and the punctuation after them never share a token then.
_PARTS_AT_LETTERS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
#: Words of Latin letters, as every version of Unicode has them, and what may follow them.
_LETTERS_FIRST = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<punctuation>[!-&(-/:-@]*)$"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass
class Example:
    """The part of an example that is still to be placed."""

    key: int
    start: int
    tokens: int
    loss: int


def encode_whole_words(tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each word has, and all ids in order.

    One call for many words costs about half as much as a call for each.
    """
    (mark,) = tokenizer.encode(_MARK, add_special_tokens=False).ids
    lengths, ids = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    for start in range(0, len(words), _WORDS_AT_ONCE):
        some = words.slice(start, _WORDS_AT_ONCE).to_pylist()
        (encoded,) = tokenizer.encode_batch_fast([f" {_MARK} ".join([*some, ""])], add_special_tokens=False)
        found = np.array(encoded.ids, np.int32)
        ends = np.flatnonzero(found == mark)
        if len(ends) == len(some):
            lengths.append(np.diff(ends, prepend=-1) - 1)
            ids.append(found[found != mark])
        else:  # A word has the mark in it.
            each = [encoded.ids for encoded in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            lengths.append(np.array([len(own) for own in each]))
            ids.append(np.array([one for own in each for one in own], np.int32))
    return np.concatenate(lengths), np.concatenate(ids)


def _in_order(sizes: np.ndarray, ids: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sizes and all ids of the words that ``order`` numbers."""
    each = sizes[order]
    ends = np.cumsum(each)
    places = np.repeat((np.cumsum(sizes) - sizes)[order] - (ends - each), each) + np.arange(each.sum())
    return each, ids[places]


class RunEncoder:
    """Encodes single runs of lower-case letters or punctuation, which need neither normalizing nor parting."""

    def __init__(self, settings: dict):
        from tokenizers import Tokenizer

        steps = [{"type": "WhitespaceSplit"}, settings["pre_tokenizer"]["pretokenizers"][1]]
        settings = settings | {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}}
        self._tokenizer = Tokenizer.from_str(json.dumps(settings))
        vocabulary, ending = settings["model"]["vocab"], settings["model"]["end_of_word_suffix"]
        self._ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_run[[number for token, number in vocabulary.items() if token.endswith(ending)]] = True

    @staticmethod
    def suits(settings: dict) -> bool:
        """Whether a tokenizer with these settings parts texts at letters and marks the last token of each run."""
        known = all(settings[name] == value for name, value in _PARTS_AT_LETTERS.items())
        return known and settings["model"]["type"] == "BPE" and bool(settings["model"]["end_of_word_suffix"])

    def encode(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each run has, and all ids in order."""
        ids = [np.empty(0, np.int32)]
        for start in range(0, len(runs), _WORDS_AT_ONCE):
            some = " ".join(runs.slice(start, _WORDS_AT_ONCE).to_pylist())
            ids += [np.array(encoded.ids, np.int32) for encoded in self._tokenizer.encode_batch_fast([some], add_special_tokens=False)]
        ids = np.concatenate(ids)
        lengths = np.zeros(len(runs), np.int64)
        lengths[np.asarray(pc.not_equal(runs, ""))] = np.diff(np.flatnonzero(self._ends_run[ids]), prepend=-1)
        return lengths, ids


def encode_words(tokenizers: tuple, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each word has, and all ids in order, by a tokenizer and, if there is one, its ``RunEncoder``.

    Normalizing and parting is most of a tokenizer's work. So words are parted here after their
    letters, and each distinct run is encoded once.
    """
    tokenizer, run_encoder = tokenizers
    if run_encoder is None or not len(words):
        return encode_whole_words(tokenizer, words)
    letters, punctuation = pc.extract_regex(words, _LETTERS_FIRST).flatten()
    parted = np.asarray(letters.is_valid())
    runs = pa.concat_arrays([pc.utf8_lower(letters.drop_null()), punctuation.drop_null()]).dictionary_encode()
    sizes, ids = run_encoder.encode(runs.dictionary)
    other_sizes, other_ids = encode_whole_words(tokenizer, words.filter(pa.array(~parted)))
    order = np.full((len(words), 2), len(sizes) + len(other_sizes))
    order[parted] = np.asarray(runs.indices).reshape(2, -1).T
    order[~parted, 0] = len(sizes) + np.arange(len(other_sizes))
    each, ids = _in_order(np.concatenate([sizes, other_sizes, [0]]), np.concatenate([ids, other_ids]), order.ravel())
    return each.reshape(-1, 2).sum(axis=1), ids


class TextEncoder:
    """Turns texts into token ids, for tokenizers that no token crosses white space in.

    Each distinct word is encoded once. When more than ``most_words`` are remembered,
    it starts afresh, which costs time but changes no result.
    """

    def __init__(self, tokenizer, end_id: int, most_words: int = 2_000_000):
        settings = json.loads(tokenizer.to_str())
        self._tokenizers = tokenizer, RunEncoder(settings) if RunEncoder.suits(settings) else None
        self._end_id, self._most_words = end_id, most_words
        self._forget()

    def _forget(self) -> None:
        self._words, self._lengths, self._ids = pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0, np.int32)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The places of distinct words among those remembered, new ones included."""
        numbers = pc.index_in(words, value_set=self._words).fill_null(-1).to_numpy().astype(np.int64)
        if len(self._words) + np.count_nonzero(numbers < 0) > self._most_words:
            self._forget()
            numbers[:] = -1
        new = numbers < 0
        numbers[new] = len(self._words) + np.arange(np.count_nonzero(new))
        added = words.filter(pa.array(new))
        lengths, ids = encode_words(self._tokenizers, added)
        self._words = pa.concat_arrays([self._words, added])
        self._lengths, self._ids = np.append(self._lengths, lengths), np.append(self._ids, ids)
        return numbers

    def encode(self, texts: pa.Array) -> pa.Array:
        """Each text's token ids and the end id; null texts count as empty."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        bounds = np.asarray(words.offsets) - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        numbers = self._numbers(coded.dictionary)[np.asarray(coded.indices)]
        # The end id is one more word, placed after each text's last.
        sizes, ids = np.append(self._lengths, 1), np.append(self._ids, np.int32(self._end_id))
        order = np.insert(numbers, bounds[1:], len(self._lengths))
        bounds = bounds + np.arange(len(bounds))
        each, ids = _in_order(sizes, ids, order)
        ends = np.concatenate(([0], np.cumsum(each)))
        return pa.ListArray.from_arrays(pa.array(ends[bounds].astype(np.int32)), pa.array(ids))


def worker_encoder(tokenizer_file: str, end_id: int) -> TextEncoder:
    """This worker's encoder for a tokenizer file. It remembers words from one task to the next."""
    return _load_encoder(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns, end_id)


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_file: str, changed: int, end_id: int) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return TextEncoder(tokenizer, end_id)


def pack(examples: Iterator[Example], limits: Limits, *, cut: bool, pool_size: int = 256) -> Iterator[list[Example]]:
    """Sequences of example parts. Only whole examples are placed unless ``cut``."""
    pool: list[Example] = []
    for example in examples:
        if not cut and (example.tokens > limits.tokens or example.loss > limits.loss_tokens):
            raise ValueError(f"an example of {example.tokens} tokens, {example.loss} with loss, fits no sequence")
        pool.append(example)
        while len(pool) >= pool_size:
            yield _fill(pool, limits, limits.tokens, cut)
    while pool:
        left = sum(example.tokens for example in pool)
        size = limits.tokens if left >= limits.tokens or not cut else 1 << (left.bit_length() - 1)
        yield _fill(pool, limits, size, cut)


def _fill(pool: list[Example], limits: Limits, size: int, cut: bool) -> list[Example]:
    """Take one sequence's parts out of the pool."""
    whole = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    room = np.array([size, limits.segments, limits.loss_tokens])
    placed: list[Example] = []
    demands = np.array([(example.tokens, 1, example.loss) for example in pool])
    waiting = np.ones(len(pool), bool)
    while room.min() > 0 and waiting.any():
        fits = waiting & (demands <= room).all(axis=1)
        if fits.any():
            best = int(np.where(fits, (demands / whole) @ (room / whole), -1.0).argmax())
            placed.append(pool[best])
            room = room - demands[best]
            waiting[best] = False
        elif cut:
            longest = int(np.where(waiting, demands[:, 0], -1).argmax())
            source = pool[longest]
            length = int(min(room[0], room[2], source.tokens - 1))
            loss = min(source.loss, length)
            placed.append(Example(source.key, source.start, length, loss))
            pool[longest] = Example(source.key, source.start + length, source.tokens - length, source.loss - loss)
            break
        else:
            break
    pool[:] = [example for example, left in zip(pool, waiting) if left]
    return placed


_PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str, end_id: int = 2,
    limits: Limits = Limits(), keep_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and pack them, cut where needed, into training sequences.

    Returns a row per piece: the document's id, ``start`` (its ids before the piece),
    ``length``, ``ids_crc32`` (checksum of the ids as little-endian 32-bit numbers),
    ``doc_tokens`` (all the document's ids), ``sequence_id``, ``offset`` (place in the
    sequence) and, with ``keep_ids``, the ``ids``. Every document ends with
    ``end_id``, so null and empty texts are one token long. Ids may repeat or be null.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file, end_id)
        held: dict[int, tuple] = {}

        def examples() -> Iterator[Example]:
            key = 0
            for batch in batches:
                names = iter(batch["id"])
                for part in in_slices(batch["text"]):
                    for ids in encoder.encode(part):
                        values = np.array(ids.values)
                        held[key] = next(names).as_py(), values, len(values)
                        yield Example(key, 0, len(values), len(values))
                        key += 1

        number = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        for parts in pack(examples(), limits, cut=True):
            offset = 0
            for part in parts:
                name, ids, total = held[part.key]
                own = ids[part.start : part.start + part.tokens]
                checksum = zlib.crc32(own.astype("<u4").tobytes())
                rows.append((name, part.start, part.tokens, checksum, total, number, offset, *([own] if keep_ids else [])))
                offset += part.tokens
                if part.start + part.tokens == total:
                    del held[part.key]
            number += 1
            if len(rows) >= 2000:
                yield _as_batch(rows, batch_schema)
                rows = []
        if rows:
            yield _as_batch(rows, batch_schema)

    batch_schema = pa.schema([
        ("id", pa.string() if id_type == "string" else pa.int64()), *((name, pa.int64()) for name in
        ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")), *([("ids", pa.list_(pa.int32()))] if keep_ids else []),
    ])
    packed = texts.mapInArrow(pieces, f"id {id_type}, {_PIECES}" + ", ids array<int>" * keep_ids)
    return packed.withColumnRenamed("id", id_col)


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file=tokenizer, keep_ids=False)
