"""Ranked lexical search with the index partitioned by term, and queries sent along it.

Documents are cut into blocks. A block's postings (term, document, occurrences) are split
among owners, each of which owns some terms. A bundle of items travels with a block from
owner to owner. It carries a sparse accumulator, the score so far of each document for
each item, to which every owner adds the contributions of its terms. All arithmetic on
scores is on whole numbers, so neither the order of owners nor the cut into blocks
changes a result.

Rare terms come first. They give most of a score, so by the time common words arrive,
which almost every document has, most documents can't reach a block's leading scores any
more and need no accumulator. That test is exact: a document is passed over only if its
score and the most that later terms can add stay below scores already reached.

The items are a bounded set at a time; documents may be any number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, LongType, StructField, StructType

from tripyard.llm.tables import read_table, stored
from tripyard.llm.words import ALPHANUMERIC, Vocabulary, hash_words, in_slices
from tripyard.llm.workers import prepare_workers

_BLOCK_POSTINGS = 1 << 19
_BUNDLE_ITEMS = 32
_POSTINGS = "block long, n_docs long, n_terms long, sizes array<long>, terms array<int>, rows array<int>, counts array<int>"
_BUNDLE = "block long, bundle int, items array<int>, rows array<int>, scores array<long>"


@dataclass
class _Items:
    """A bounded set of items: the terms of all and, for each bundle, which item has which term."""

    ids: list
    vocabulary: Vocabulary
    bundles: list[tuple[np.ndarray, np.ndarray]]  # items grouped by term, and where each term's group starts


def _item_sets(items: DataFrame, item_col: str, text_col: str, set_chars: int) -> Iterator[_Items]:
    """The items in sets of about ``set_chars`` characters; rows that share an id are one item."""
    ids, texts, owners, size = [], [], [], 0
    rows = items.where(F.col(text_col).isNotNull()).select(item_col, text_col).orderBy(item_col, text_col)
    for item, text in rows.toLocalIterator():
        if not ids or item != ids[-1]:
            if size > set_chars:
                yield _item_set(ids, texts, owners)
                ids, texts, owners, size = [], [], [], 0
            ids.append(item)
        texts.append(text)
        owners.append(len(ids) - 1)
        size += len(text)
    if ids:
        yield _item_set(ids, texts, owners)


def _item_set(ids: list, texts: list[str], owners: list[int]) -> _Items:
    hashes, offsets = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    vocabulary = Vocabulary(hashes)
    items = np.repeat(owners, np.diff(offsets))
    pairs = np.unique(vocabulary.numbers(hashes) * len(ids) + items)
    terms, items = pairs // len(ids), pairs % len(ids)
    bundles = []
    for first in range(0, len(ids), _BUNDLE_ITEMS):
        mine = (items >= first) & (items < first + _BUNDLE_ITEMS)
        bundles.append((items[mine] - first, np.searchsorted(terms[mine], np.arange(len(vocabulary.hashes) + 1))))
    return _Items(ids, vocabulary, bundles)


def _index(docs: DataFrame, items: Broadcast, id_col: str, text_col: str) -> DataFrame:
    """Blocks of documents: every document's id and length, and its postings of the items' terms."""
    id_type = docs.schema[id_col].dataType

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = items.value.vocabulary
        number = TaskContext.get().partitionId() << 32
        ids, sizes, postings, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            lengths = np.concatenate(sizes)
            terms, rows, counts = (np.concatenate(part).astype(np.int32) for part in zip(*postings))
            columns = number, int((lengths > 0).sum()), int(lengths.sum()), lengths, terms, rows, counts
            all_ids = pa.concat_arrays(ids)
            held_ids = pa.ListArray.from_arrays(pa.array([0, len(all_ids)], pa.int32()), all_ids)
            return pa.RecordBatch.from_arrays([*(pa.array([column]) for column in columns), held_ids], names)

        for batch in batches:
            start = 0
            for texts in in_slices(batch.column(1)):
                hashes, offsets = hash_words(texts, ALPHANUMERIC)
                places, numbers = vocabulary.find(hashes)
                rows = np.searchsorted(offsets, places, "right") - 1
                pairs, counts = np.unique(rows * len(vocabulary.hashes) + numbers, return_counts=True)
                earlier = sum(map(len, sizes))
                ids.append(batch.column(0).slice(start, len(texts)))
                sizes.append(np.diff(offsets))
                postings.append((pairs % len(vocabulary.hashes), earlier + pairs // len(vocabulary.hashes), counts))
                start += len(texts)
                held += len(pairs) + len(texts)
                if held > _BLOCK_POSTINGS:
                    yield block()
                    number += 1
                    ids, sizes, postings, held = [], [], [], 0
        if ids:
            yield block()

    schema = f"{_POSTINGS}, ids {ArrayType(id_type).simpleString()}"
    names = [field.split()[0] for field in schema.split(", ")]
    return stored(docs.select(id_col, text_col).mapInArrow(blocks, schema), "postings")


@dataclass
class _Ranking:
    """What a score needs besides a posting: corpus totals and each term's weight, owner and best gain."""

    n_docs: int
    n_terms: int
    weights: np.ndarray
    owners: np.ndarray
    best: np.ndarray

    def gains(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self.weights[terms] * _saturation(counts, sizes, self.n_docs, self.n_terms)


def _saturation(counts: np.ndarray, sizes: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """A term's frequency in a document, damped and set against the document's length."""
    length = 50 + (50 * sizes.astype(np.int64) * n_docs) // max(n_terms, 1)
    return (1_000_000_000 * counts.astype(np.int64)) // (1000 * counts.astype(np.int64) + 20 * length)


def _rank_terms(index: DataFrame, n_vocabulary: int, n_owners: int) -> _Ranking:
    """Count each term's documents over the whole index, and deal terms to owners, rarest first."""
    totals = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = totals.docs or 0, totals.terms or 0

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, best = np.zeros(n_vocabulary, np.int64), np.zeros(n_vocabulary, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                sizes, terms, rows, counts = (batch.column(n)[row].values.to_numpy() for n in range(4))
                found += np.bincount(terms, minlength=n_vocabulary)
                np.maximum.at(best, terms, _saturation(counts, sizes[rows], n_docs, n_terms))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used]), pa.array(best[used])], ["term", "docs", "best"])

    # At most one row for each term of the item set.
    rows = (
        index.select("sizes", "terms", "rows", "counts").mapInArrow(counted, "term long, docs long, best long")
        .groupBy("term").agg(F.sum("docs").alias("docs"), F.max("best").alias("best")).collect()
    )
    docs, weights, best = (np.zeros(n_vocabulary, np.int64) for _ in range(3))
    for row in rows:
        docs[row.term] = row.docs
        weights[row.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row.docs + 1)))
        best[row.term] = weights[row.term] * row.best
    order = np.argsort(docs, kind="stable")
    owners = np.empty(n_vocabulary, np.int64)
    before = np.cumsum(docs[order]) - docs[order]
    owners[order] = np.minimum(before * n_owners // max(int(docs.sum()), 1), n_owners - 1)
    return _Ranking(n_docs, n_terms, weights, owners, best)


def _expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of several ranges, and the range that each belongs to."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes), owner


def _visit(index: DataFrame, bundles: DataFrame, owner: int, items: Broadcast, ranking: Broadcast, top: int) -> DataFrame:
    """Take every bundle to one owner of terms, which adds its contributions."""

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes, terms, rows, counts = (batch.column(n)[row].values.to_numpy() for n in range(1, 5))
                mine = ranking.value.owners[terms] == owner
                terms, rows = terms[mine], rows[mine]
                gains = ranking.value.gains(terms, counts[mine], sizes[rows])
                columns = batch.column(0)[row].as_py(), len(sizes), terms, rows, gains
                yield pa.RecordBatch.from_arrays([pa.array([column]) for column in columns], ["block", "size", "terms", "rows", "gains"])

    def add(postings: pa.Table, travelling: pa.Table) -> pa.Table:
        size = postings.column(1)[0].as_py()
        terms, rows, gains = (postings.column(n)[0].values.to_numpy() for n in range(2, 5))
        later = np.where(ranking.value.owners > owner, ranking.value.best, 0)
        columns = [], [], []
        for place, number in enumerate(travelling.column(1).to_pylist()):
            members, starts = items.value.bundles[number]
            item, row, score = (travelling.column(n)[place].values.to_numpy() for n in range(2, 5))
            places, posting = _expand(starts[terms], starts[terms + 1])
            cells = np.concatenate([item.astype(np.int64) * size + row, members[places] * size + rows[posting]])
            # Sums of doubles are exact here: they are whole and far below 2**53.
            sums = np.bincount(cells, np.concatenate([score, gains[posting]]), _BUNDLE_ITEMS * size)
            coming = np.bincount(members, np.repeat(later, np.diff(starts)), _BUNDLE_ITEMS)
            kept = np.flatnonzero(_in_reach(sums.reshape(_BUNDLE_ITEMS, size), coming, top))
            for column, values in zip(columns, (kept // size, kept % size, sums[kept])):
                column.append(values)
        arrays = [pa.array(column, kind.type) for column, kind in zip(columns, list(travelling.schema)[2:])]
        return pa.table([travelling.column(0), travelling.column(1), *arrays], schema=travelling.schema)

    postings = index.select("block", "sizes", "terms", "rows", "counts").mapInArrow(
        owned, "block long, size long, terms array<int>, rows array<int>, gains array<long>"
    )
    return postings.groupBy("block").cogroup(bundles.groupBy("block")).applyInArrow(add, _BUNDLE)


def _in_reach(sums: np.ndarray, coming: np.ndarray, top: int) -> np.ndarray:
    """Which documents can still be among an item's ``top`` best of this block.

    The best scores so far only grow, so a document that can't reach the last of them may go.
    """
    floor = np.zeros(len(sums))
    if sums.shape[1] > top:
        floor = np.partition(sums, -top, axis=1)[:, -top]
    return (sums > 0) & (sums + coming[:, None] >= floor[:, None])


def _best_of_blocks(index: DataFrame, bundles: DataFrame, items: Broadcast, item_type: DataType, top: int) -> DataFrame:
    """Each block's best documents for each item, with the ids of both."""
    id_type = index.schema["ids"].dataType.elementType

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in range(batch.num_rows):
                item, row, score = (batch.column(n)[place].values.to_numpy() for n in range(1, 4))
                ids = batch.column(4)[place].values.take(pa.array(row))
                by_id = np.argsort(pc.sort_indices(ids).to_numpy())  # nulls last
                order = np.lexsort((by_id, -score, item))
                rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
                order = order[rank < top]
                first = batch.column(0)[place].as_py() * _BUNDLE_ITEMS
                names = pa.array([items.value.ids[first + n] for n in item[order]], to_arrow_type(item_type))
                yield pa.RecordBatch.from_arrays([names, ids.take(pa.array(order)), pa.array(score[order])], ["item", "id", "score"])

    schema = StructType([StructField("item", item_type), StructField("id", id_type), StructField("score", LongType())])
    return bundles.join(index.select("block", "ids"), "block").select("bundle", "items", "rows", "scores", "ids").mapInArrow(chosen, schema)


def rank_documents(
    docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", top: int = 50, owners: int = 4, set_chars: int = 4_000_000,
) -> DataFrame:
    """The ``top`` best documents for each item: item, rank from 1, document id and score.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII; A-Z count
    as a-z. Equal scores rank by ascending id, ids that are null last. Every row of ``docs``
    is a document of its own, also where ids repeat; rows of ``items`` that share an id,
    null included, are one item. Null and empty texts have no terms: as documents they
    are never found and don't count in the statistics, and as items they find nothing.
    Other columns are ignored. The result's columns are named ``item_col``, ``rank``,
    ``id_col`` and ``score``.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    id_type, item_type = docs.schema[id_col].dataType, items.schema[item_col].dataType
    schema = StructType([StructField("item", item_type), StructField("id", id_type), StructField("score", LongType())])
    found = spark.createDataFrame([], schema)
    for item_set in _item_sets(items, item_col, item_text_col, set_chars):
        shared = spark.sparkContext.broadcast(item_set)
        index = _index(docs, shared, id_col, text_col)
        ranking = spark.sparkContext.broadcast(_rank_terms(index, len(item_set.vocabulary.hashes), owners))
        nothing = {name: F.array().cast(kind) for name, kind in (("items", "array<int>"), ("rows", "array<int>"), ("scores", "array<long>"))}
        numbers = F.sequence(F.lit(0), F.lit(len(item_set.bundles) - 1))
        bundles = index.select("block", F.explode(numbers).alias("bundle")).withColumns(nothing)
        for owner in range(owners):
            bundles = _visit(index, bundles, owner, shared, ranking, top)
        found = found.unionByName(_best_of_blocks(index, bundles, shared, item_type, top))
    # Spark keeps only each task's best rows before it brings an item's rows together.
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item", "rank", "id", "score").toDF(item_col, "rank", id_col, "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark")
    )
