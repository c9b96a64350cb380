"""Near-duplicate groups of documents by circulant MinHash.

Two permutations make every coordinate of a signature: the first scatters a
document's word shingles over a fixed range, and the second, shifted by one
place for each coordinate, ranks them. The shifted copies of the second lie next
to each other in memory, so a shingle's ranks are one slice of it.

Documents with equal bands of coordinates become candidates, and every link is
confirmed on the full shingle sets. Within a bucket of equal bands, all members
are first compared with one leader. Only buckets whose members are then still in
different groups get the remaining comparisons, in blocks of bounded size, of
which only the links leave the task. So large groups of copies cost one comparison
per member, and no link between different texts is lost.

With 48 bands of 6 coordinates, a pair at the threshold of 0.8 misses every
bucket with a chance of 5 in 10 million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.tables import read_table, stored
from tripyard.llm.words import SPACED, hash_words, in_slices, mix
from tripyard.llm.workers import prepare_workers

BANDS, ROWS = 48, 6
_RANGE_BITS = 20
#: Shingles of a bucket's members that one comparing task holds on either side.
_BLOCK_SHINGLES = 2_000_000


@cache
def _ranks() -> np.ndarray:
    """Row ``i``: the ranks of place ``i`` under each shift of the second permutation."""
    ranks = np.argsort(mix(np.arange(1 << _RANGE_BITS, dtype=np.uint64))).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: BANDS * ROWS]]), BANDS * ROWS)


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``words`` words, as sorted hashes."""
    for part in in_slices(texts):
        hashes, offsets = hash_words(part, SPACED)
        for start, end in zip(offsets[:-1], offsets[1:]):
            run = hashes[start:end]
            size = max(1, min(words, len(run)))
            shingles = np.zeros(max(0, len(run) - size + 1), np.uint64)
            for place in range(size):
                shingles = mix(shingles + run[place : len(run) - size + 1 + place])
            yield np.unique(shingles)


def _sketching(words: int):
    @F.arrow_udf("struct<n_shingles: long, content: long, bands: array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        ranks = _ranks()
        sizes, contents, bands = [], [], []
        for shingles in _shingle_sets(texts, words):
            sizes.append(len(shingles))
            contents.append(np.add.reduce(mix(shingles + np.uint64(1))) if len(shingles) else np.uint64(0))
            if len(shingles):
                # The top bits of a mixed hash are its place under the first permutation.
                places = (shingles >> np.uint64(64 - _RANGE_BITS)).astype(np.int64)
                signature = ranks[places[0]].copy()
                for part in range(0, len(places), 256):
                    np.minimum(signature, ranks[places[part : part + 256]].min(axis=0), out=signature)
                key = np.arange(BANDS, dtype=np.uint64)
                for row in signature.reshape(BANDS, ROWS).T:
                    key = mix(key + row)
                bands.append(key.view(np.int64))
            else:
                bands.append(np.empty(0, np.int64))
        lengths = np.cumsum([0, *map(len, bands)], dtype=np.int32)
        flat = np.concatenate(bands) if bands else np.empty(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(np.array(contents, np.uint64).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(lengths), pa.array(flat))],
            names=["n_shingles", "content", "bands"],
        )

    return sketch


def _shingling(words: int):
    @F.arrow_udf("array<long>")
    def shingle(texts: pa.Array) -> pa.Array:
        sets = list(_shingle_sets(texts, words))
        lengths = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        flat = np.concatenate(sets) if sets else np.empty(0, np.uint64)
        return pa.ListArray.from_arrays(pa.array(lengths), pa.array(flat.view(np.int64)))

    return shingle


def _linked(shared: F.Column, left: F.Column, right: F.Column, percent: int) -> F.Column:
    return 100 * shared >= percent * (left + right - shared)


def _links_in_blocks(percent: int):
    """Compare the members of two blocks of a bucket that are in different groups."""

    def compare(block: pa.Table) -> pa.Table:
        members = block.combine_chunks()
        nodes = members["node"].to_numpy()
        groups = members["group"].to_numpy()
        sets = members["shingles"].combine_chunks()
        lengths = np.diff(np.asarray(sets.offsets))
        _, numbers = np.unique(np.asarray(sets.flatten()), return_inverse=True)
        starts = np.concatenate(([0], np.cumsum(lengths)))
        marks = np.zeros(numbers.max() + 1, bool)
        values, counts = np.unique(groups, return_counts=True)
        largest = values[counts.argmax()]
        found = []
        for one in np.flatnonzero(groups != largest):
            own = numbers[starts[one] : starts[one + 1]]
            marks[own] = True
            shared = np.add.reduceat(marks[numbers], starts[:-1], dtype=np.int64)
            marks[own] = False
            near = 100 * shared >= percent * (lengths + lengths[one] - shared)
            others, at = np.unique(groups[near & (groups != groups[one])], return_index=True)
            partners = nodes[near & (groups != groups[one])][at]
            found += [(int(nodes[one]), int(other)) for other in partners]
        return pa.table({"a": [a for a, _ in found], "b": [b for _, b in found]},
                        schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return compare


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns a row for each row of ``docs``: the id, ``n_shingles`` (the size of its
    set of distinct shingles), ``component_id`` (the least id it is linked with,
    directly or through others), ``kept`` (whether that is its own id), ``text_hash``
    and ``chosen`` (whether id and text are those that stand for the group). A text of
    fewer words is one shingle as a whole. Texts without words have no shingle
    and are linked with nothing; rows with a null id take part, but lend no id to
    their group and are kept only if it has none.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(
        docs.select("id", F.xxhash64("text").alias("text_hash"), _sketching(shingle_words)("text").alias("sketch"))
        .select("id", "text_hash", "sketch.*"),
        "sketches",
    )
    # Equal sets are one node, which the hash of the set names.
    nodes = sketches.where("n_shingles > 0").groupBy("content").agg(
        F.min("id").alias("id"), F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("copy"), F.first("bands").alias("bands")
    )
    banded = nodes.select(F.col("content").alias("node"), "copy", F.explode("bands").alias("bucket"))
    leaders = banded.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("members")).where("members > 1")
    buckets = stored(banded.join(leaders, "bucket"), "buckets")

    members = buckets.groupBy("node").agg(F.first("copy").alias("copy")).select("node", "copy.*")
    texts = docs.withColumn("text_hash", F.xxhash64("text"))
    same = texts["id"].eqNullSafe(members["id"]) & (texts["text_hash"] == members["text_hash"])
    sets = stored(
        texts.join(members, same).select("node", "text").dropDuplicates(["node"])
        .select("node", _shingling(shingle_words)("text").alias("shingles")),
        "sets",
    )
    with_leader = buckets.where("node != leader").select("node", "leader").distinct()
    led = (
        with_leader.join(sets, "node")
        .join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("others")), "leader")
        .where(_linked(F.size(F.array_intersect("shingles", "others")), F.size("shingles"), F.size("others"), percent))
        .select(F.col("node").alias("a"), F.col("leader").alias("b"))
    )
    led = stored(led, "led")
    groups = connected_components(led)
    grouped = buckets.where("members > 2").select("bucket", "node").join(groups, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("group")
    )
    grouped = stored(grouped, "grouped")
    sized = sets.select("node", F.size("shingles").alias("n_shingles"))
    mixed = (
        grouped.join(sized, "node").groupBy("bucket")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.sum("n_shingles").alias("total"))
        .where("low != high")
        .select("bucket", F.ceil(F.col("total") / _BLOCK_SHINGLES).cast("int").alias("blocks"))
    )
    own = F.pmod(F.hash("node"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y"))
    )
    crossed = (
        grouped.join(mixed, "bucket").withColumn("pair", F.explode(pairs))
        .join(sets, "node").select("bucket", "pair", "node", "group", "shingles")
        .groupBy("bucket", "pair").applyInArrow(_links_in_blocks(percent), "a long, b long")
    )
    groups = connected_components(stored(led.unionAll(crossed), "confirmed"))

    named = groups.join(nodes.select(F.col("content").alias("node"), "id", "copy"), "node")
    names = named.groupBy("component").agg(F.min("id").alias("component_id"), F.min("copy").alias("chosen"))
    named = named.join(names, "component").select(F.col("node").alias("content"), "component_id", "chosen")
    alone = nodes.select("content", F.col("id").alias("least_id"), "copy")
    worded = (
        sketches.where("n_shingles > 0").join(alone, "content").join(named, "content", "left")
        .withColumn("chosen", F.coalesce("chosen", "copy"))
        .select(
            "id", "n_shingles", F.coalesce("component_id", "least_id", "id").alias("component_id"), "text_hash",
            (F.col("id").eqNullSafe(F.col("chosen.id")) & (F.col("text_hash") == F.col("chosen.text_hash"))).alias("chosen"),
        )
    )
    wordless = sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"), "text_hash", F.lit(True).alias("chosen"))
    return worded.unionByName(wordless).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash", "chosen"
    )


def without_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group: that with the least id.

    Rows are told apart by id and text, so different texts may share an id and ids may be
    null; of rows equal in both, one stays. Texts without words stay. The result has the
    columns of ``docs``.
    """
    groups = near_duplicates(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words, percent=percent)
    dropped = groups.where("not chosen").select(F.col(id_col).alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    marked = docs.withColumn("__text_hash", F.xxhash64(text_col))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash"))
    return marked.join(dropped, same, "left_anti").dropDuplicates([id_col, "__text_hash"]).drop("__text_hash")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by word pairs."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
