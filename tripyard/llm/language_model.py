"""Scores of documents under a language model of the corpus.

Words are scored after the longest run of preceding words that says more about them
than its endings do. Without such a run, frequent words are scored by their counts. What absolute discounting takes from
those goes to the spelling of words, a probabilistic suffix tree that learns from
every distinct word of the training documents. So a new word costs as much as its
letters surprise. Beside this score stands that of plain word counts.

Documents are read once, into blocks of a bounded size that keep numbers instead of
texts. Each block asks for the corpus counts of its distinct words only, so no task
needs the whole vocabulary. The tree is a table too, of which each part of the
vocabulary gets what its words look up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.suffixtree import count_contexts, fit_tree, spelling_scores
from tripyard.llm.tables import discard, read_table, stored
from tripyard.llm.wordruns import collected, dealt, final_scores, packed, recall_runs, unpacked
from tripyard.llm.words import SPACED, hash_words, in_slices
from tripyard.llm.workers import prepare_workers

_BLOCK_BYTES = 14 << 20
#: Distinct words that one task spells at a time.
_PART_WORDS = 100_000
#: Symbols of the corpus for each part that its words and runs are dealt to.
_PART_SYMBOLS = 2_000_000


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of all texts, and each word's place among them and its text."""
    coded, owners, done = [], [], 0
    for piece in in_slices(texts):
        split = pc.ascii_split_whitespace(pc.ascii_lower(piece))
        rows = np.repeat(np.arange(done, done + len(piece), dtype=np.int32), np.diff(np.asarray(split.offsets)))
        words = split.flatten()
        real = pc.not_equal(words, "")
        coded.append(words.filter(real).dictionary_encode())
        owners.append(rows[np.asarray(real)])
        done += len(piece)
    chunks = pa.chunked_array(coded).unify_dictionaries().chunks
    return chunks[0].dictionary, np.concatenate([np.asarray(chunk.indices) for chunk in chunks]), np.concatenate(owners)


def _joined(words: pa.Array, slices: list[slice]) -> pa.Array:
    """The words of each slice as one text."""
    bounds = pa.array([some.start for some in slices] + [len(words)], pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(bounds, words), " ")


def _split(words: str) -> pa.Array:
    return pc.split_pattern(pa.array([words]), " ").flatten() if words else pa.array([], pa.string())


def _into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of about equal size of text, with their distinct words, how often training documents have them, and each symbol's word.

    A text's symbols are its words and one end, whose number follows those of the words.
    """

    def block(number: int, rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        words, places, owners = _words(pa.concat_arrays(rows["text"].chunks))
        held_out = np.asarray(rows["held_out"]).astype(bool)
        sizes = np.bincount(owners, minlength=len(rows)) + 1
        counts = np.bincount(places, ~held_out[owners], len(words)).astype(np.int64)
        symbols = np.full(sizes.sum() + 1, len(counts))
        symbols[np.arange(len(owners)) + owners + 1] = places
        return pa.RecordBatch.from_pydict({
            "block": pa.array([number], pa.int64()),
            "texts": pa.array([int((~held_out).sum())], pa.int64()),
            "symbols": pa.array([len(symbols) - 1], pa.int64()),
            "ids": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), pa.concat_arrays(rows["id"].chunks)),
            "docs": pa.array([packed(sizes, held_out.astype(np.int64))], pa.binary()),
            "places": pa.array([packed(symbols)], pa.binary()),
            "words": _joined(words, [slice(0, len(words))]),
            "counts": pa.array([packed(counts)], pa.binary()),
        })

    number, size, waiting = TaskContext.get().partitionId() << 33, 0, []
    for batch in batches:
        waiting.append(batch)
        size += pc.sum(pc.binary_length(batch["text"])).as_py() or 0
        if size >= _BLOCK_BYTES:
            yield block(number, pa.Table.from_batches(waiting))
            number, size, waiting = number + 1, 0, []
    if sum(map(len, waiting)):
        yield block(number, pa.Table.from_batches(waiting))


def _ask_words(parts: int):
    """Each block's words and their counts, for each part of the vocabulary."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = _split(row["words"]), unpacked(row["counts"], 1)[0]
                order, slices = dealt(hash_words(words, SPACED)[0], parts)
                words, counts = words.take(pa.array(order)), counts[order]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part for part, _ in slices], pa.int64()),
                    "block": pa.array([row["block"]] * len(slices), pa.int64()),
                    "words": _joined(words, [of_part for _, of_part in slices]),
                    "counts": pa.array([packed(counts[of_part]) for _, of_part in slices], pa.binary()),
                })

    return ask


def _add_up(key: tuple, asked: pa.Table) -> pa.Table:
    """The distinct words of one part of the vocabulary."""
    words = pa.concat_arrays([_split(words) for words in asked["words"].to_pylist()]).dictionary_encode()
    counts = np.concatenate([unpacked(data, 1)[0] for data in asked["counts"].to_pylist()])
    counts = np.bincount(np.asarray(words.indices), counts, len(words.dictionary)).astype(np.int64)
    return pa.table({"home": pa.array([key[0].as_py()] * len(counts), pa.int64()), "word": words.dictionary, "count": counts})


def _answer_words(parts: int):
    """Tell the blocks the number, the count and the spelling's log10 probability of each word that they asked for."""

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        known = known.combine_chunks().sort_by("word")
        columns = np.arange(len(known)) * parts + asked["part"][0].as_py() + 1, known["count"].to_numpy(), known["spelled"].to_numpy()
        vocabulary, data = pa.concat_arrays(known["word"].chunks), []
        for words in asked["words"].to_pylist():
            places = pc.index_in(_split(words), value_set=vocabulary).to_numpy()
            data.append(packed(*(column[places] for column in columns)))
        return pa.table({"block": asked["block"], "part": asked["part"], "data": pa.array(data, pa.binary())})

    return answer


def _count_spellings(part: pa.Table) -> pa.Table:
    """What the spelling of one part of the vocabulary looks up, and how often its training words have it."""
    rows = part.combine_chunks()
    packed, counts = count_contexts(pa.concat_arrays(rows["word"].chunks), rows["count"].to_numpy() > 0)
    return pa.table({"part": np.full(len(packed), rows["part"][0].as_py()), "packed": packed, "n": counts})


def _spell(part: pa.Table, tree: pa.Table) -> pa.Table:
    rows = part.combine_chunks()
    if not len(rows):
        return pa.schema({"home": pa.int64(), "word": pa.string(), "count": pa.int64(), "spelled": pa.float64()}).empty_table()
    numbers = (tree["packed"].to_numpy(), tree["log"].to_numpy()) if len(tree) else (np.zeros(0, np.int64), np.zeros(0))
    spelled = spelling_scores(pa.concat_arrays(rows["word"].chunks), *numbers)
    return pa.table({"home": rows["home"], "word": rows["word"], "count": rows["count"], "spelled": spelled})


def _with_spelling(vocabulary: DataFrame) -> DataFrame:
    """The vocabulary with the log10 probability of each word's letters, learned from the training words."""
    parts = 1 + vocabulary.count() // _PART_WORDS
    words = vocabulary.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(parts)))
    asked = stored(words.groupBy("part").applyInArrow(_count_spellings, "part long, packed long, n long"), "spellings")
    found = stored(asked.groupBy("packed").agg(F.sum("n").alias("n")).where("n > 0"), "contexts")
    tree = fit_tree(found)
    asked_tree = asked.select("part", "packed").join(tree, "packed")
    spelled = words.groupBy("part").cogroup(asked_tree.groupBy("part")).applyInArrow(_spell, "home long, word string, count long, spelled double")
    spelled = stored(spelled, "spelled-words")
    discard(vocabulary, asked, found, tree)
    return spelled


def _scoring(texts: int, tokens: int, distinct: int, discount: float, parts: int):
    """Score one block's symbols without context, given the corpus counts of its words."""

    def base(counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (tokens + distinct + 1))

    def own(spelled: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Words by their discounted counts and their spelling; none costs more than an unseen word does by plain counts."""
        spelled = 10.0 ** np.maximum(spelled, -300)
        own_tokens, own_words = max(1, tokens - texts), max(1, distinct - 1)
        chances = (np.maximum(counts - discount, 0) + discount * own_words * spelled) / own_tokens
        return np.maximum(chances, 1 / (tokens + distinct + 1))

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.select(["docs", "places", "words"]).to_pylist()[0]
        sizes, held_out = unpacked(row["docs"], 2)
        symbols = unpacked(row["places"], 1)[0]
        order, _ = dealt(hash_words(_split(row["words"]), SPACED)[0], parts)
        numbers, counts, spelled = collected(answers, order, 3)
        ending = (texts + 0.5) / (tokens + 1)
        chances = np.append(own(spelled.view(np.float64), counts) * (1 - ending), ending)
        numbers, counts = np.append(numbers, 0), np.append(counts, texts)
        starts = np.cumsum(sizes) - sizes
        total = lambda values: np.add.reduceat(values[symbols[1:]], starts)
        again = counts > 1
        return pa.table({
            "block": blocks["block"], "ids": blocks["ids"],
            "known": pa.array([packed(total((counts > 0).astype(np.int64)), total(base(counts)))], pa.binary()),
            "docs": pa.array([packed(sizes, held_out, total(np.where(again, 0, np.log10(chances))))], pa.binary()),
            "places": pa.array([packed(np.where(again, np.cumsum(again) - 1, -1)[symbols])], pa.binary()),
            "runs": pa.array([packed(numbers[again], counts[again], counts[again] / max(1, tokens), chances[again])], pa.binary()),
        })

    return score


def _scored_texts(tokens: int):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, row in zip(batch["ids"], batch.select(["known", "docs", "places", "runs"]).to_pylist()):
                sizes, held_out, _ = unpacked(row["docs"], 3)
                known, base_score = unpacked(row["known"], 2)
                yield pa.RecordBatch.from_pydict({
                    "id": ids.values, "held_out": held_out.astype(bool), "n_tokens": sizes, "n_known": known,
                    "train_tokens": np.full(len(sizes), tokens), "base_score": base_score.view(np.float64), "score": final_scores(row),
                })

    return scored


def score_texts(docs: DataFrame, held_out: F.Column, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each text by a model of the texts that aren't held out.

    Returns the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those
    that occur in training), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts) and ``score`` (by preceding words, counts and spelling). Null and empty texts
    have only the end. Ids may repeat or be null.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    blocks = stored(rows.mapInArrow(
        _into_blocks, f"block long, texts long, symbols long, ids array<{id_type}>, docs binary, places binary, words string, counts binary"
    ), "text-blocks")
    sizes = blocks.agg(F.sum("texts").alias("texts"), F.sum("symbols").alias("symbols")).first()
    texts, parts = sizes.texts or 0, 1 + (sizes.symbols or 0) // _PART_SYMBOLS
    asked = blocks.select("block", "words", "counts").mapInArrow(_ask_words(parts), "part long, block long, words string, counts binary")
    vocabulary = _with_spelling(stored(asked.groupBy("part").applyInArrow(_add_up, "home long, word string, count long"), "vocabulary"))
    words = vocabulary.agg(F.sum("count").alias("tokens"), F.count_if(F.col("count") > 0).alias("distinct"),
                           F.count_if(F.col("count") == 1).alias("once"), F.count_if(F.col("count") == 2).alias("twice")).first()
    discount = (words.once + 1) / (words.once + 2 * words.twice + 2)  # the usual estimate for absolute discounting
    tokens = (words.tokens or 0) + texts
    answers = asked.groupBy("part").cogroup(vocabulary.groupBy("home")).applyInArrow(_answer_words(parts), "block long, part long, data binary")
    score = _scoring(texts, tokens, words.distinct + int(texts > 0), discount, parts)
    single = blocks.select("block", "ids", "docs", "places", "words").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"block long, ids array<{id_type}>, known binary, docs binary, places binary, runs binary"
    )
    single = stored(single, "word-blocks")
    discard(blocks, vocabulary)
    return recall_runs(single, parts).mapInArrow(
        _scored_texts(tokens),
        f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    ).withColumnRenamed("id", id_col)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(read_table(spark, data_dir, "documents"), held_out)
