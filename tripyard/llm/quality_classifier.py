"""Quality scores from a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics (its length, its share of
symbols, capitals, repeats and so on). One class of labelled documents is then one
normal distribution with a covariance of its own, and a document's score is the chance
of the good class. Junk comes in many kinds, each far from ordinary prose in another
direction, which separate covariances express and one linear border can't.

The classes are fitted from sums of the vectors and of their products, added up by
Spark over all labelled documents. No text reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table, stored
from tripyard.llm.toxicity import held_out
from tripyard.llm.words import SPACED, hash_words, in_slices
from tripyard.llm.workers import prepare_workers

STATISTICS = (
    "words", "word_bytes", "distinct_words", "stutters", "symbols", "shouts", "capitals", "digits", "stops", "lines",
)

_SYMBOLS, _SHOUTS, _CAPITALS, _DIGITS, _STOPS, _LINES = range(1, 7)
#: The kind of each byte; capitals beyond ASCII are told by the second byte of their letters.
_KINDS = np.zeros(256, np.uint8)
for _kind, _characters in (
    (_SYMBOLS, b"#*$%&|<>{}[]\\^~=_@"), (_SHOUTS, b"!?"), (_CAPITALS, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (_DIGITS, b"0123456789"), (_STOPS, b".;:,"), (_LINES, b"\n"),
):
    _KINDS[list(_characters)] = _kind
_KINDS[0x80:0x9F] = _CAPITALS


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed ``STATISTICS`` for each text; null counts as empty.

    Counts are on a logarithmic scale. Shares ``s`` become ``log(s + 0.001)``, so that one
    symbol in a long text differs from none, but hardly from two.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    hashes, offsets = hash_words(texts, SPACED)
    words = np.diff(offsets)
    rows = np.repeat(np.arange(len(texts)), words)
    same_row = rows[1:] == rows[:-1]
    stutters = np.bincount(rows[1:][same_row & (hashes[1:] == hashes[:-1])], minlength=len(texts))
    order = np.lexsort((hashes, rows))
    repeats = np.bincount(rows[1:][same_row & (hashes[order][1:] == hashes[order][:-1])], minlength=len(texts))

    _, bounds_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(bounds_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]] if data_buffer else np.empty(0, np.uint8)
    sizes = np.diff(bounds)
    kinds = _KINDS[data]
    marked = np.flatnonzero(kinds)
    owners = np.searchsorted(bounds - bounds[0], marked, "right") - 1
    counts = np.bincount(owners * 7 + kinds[marked], minlength=7 * len(texts)).reshape(len(texts), 7)

    some_words, some_bytes = np.maximum(words, 1), np.maximum(sizes, 1)
    shares = np.column_stack([stutters / some_words, counts[:, 1:] / some_bytes[:, None]])
    return np.column_stack([
        np.log1p(words), np.log1p(sizes / some_words), np.log1p(words - repeats) / np.log1p(some_words), np.log(shares + 0.001)
    ])


@dataclass
class QuadraticDiscriminant:
    """Two normal distributions, each kept as its mean and the Cholesky factor of its covariance."""

    scale: np.ndarray
    means: np.ndarray  # a row for the poor class, then one for the good
    factors: np.ndarray  # inverse lower Cholesky factors
    offsets: np.ndarray  # log prior less half the log determinant

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """The chance that each vector belongs to the good class."""
        density = [
            offset - 0.5 * np.square((vectors / self.scale - mean) @ factor.T).sum(axis=1)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_discriminant(
    counts: np.ndarray, sums: np.ndarray, products: np.ndarray, *, pooling: float = 0.05, ridge: float = 0.01
) -> QuadraticDiscriminant:
    """The discriminant of two classes from their counts, sums and sums of products.

    Each covariance moves by ``pooling`` towards the common one, and its diagonal grows by
    ``ridge`` of the common variance, so a statistic that never varies in one class can't
    decide alone. Without documents of both classes, every score is their share of good
    ones, counted with one more of each.
    """
    size = sums.shape[1]
    total = counts.sum()
    prior = np.log((counts + 1) / (total + 2))
    if not counts.all():
        flat = np.zeros((2, size))
        return QuadraticDiscriminant(np.ones(size), flat, np.zeros((2, size, size)), prior)
    means = sums / counts[:, None]
    scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    common = scatter.sum(axis=0) / total
    scale = np.sqrt(np.maximum(common.diagonal(), 1e-6))
    units = np.outer(scale, scale)
    common = common / units
    factors, offsets = [], []
    for count, own, chance in zip(counts, scatter, prior):
        covariance = (1 - pooling) * own / count / units + pooling * common + ridge * np.eye(size)
        lower = np.linalg.cholesky(covariance)
        factors.append(np.linalg.inv(lower))
        offsets.append(chance - np.log(lower.diagonal()).sum())
    return QuadraticDiscriminant(scale, means / scale, np.array(factors), np.array(offsets))


def with_statistics(docs: DataFrame, *, text_col: str = "text", into: str = "statistics") -> DataFrame:
    """Add each text's transformed statistics; an earlier column ``into`` is replaced."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        vectors = np.concatenate([text_statistics(part) for part in in_slices(texts)])
        return pa.array(list(vectors), pa.list_(pa.float64()))

    return docs.withColumn(into, measured(F.col(text_col)))


def train_discriminant(labelled: DataFrame, *, vector_col: str = "statistics", label_col: str = "quality") -> QuadraticDiscriminant:
    """Fit the discriminant to all rows with a vector and a label of 0 or 1."""
    size = len(STATISTICS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            vectors = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            good = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for label in (0, 1):
                own = vectors[good == label]
                total[label] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        place = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel())], ["place", "value"])

    rows = labelled.where(F.col(vector_col).isNotNull() & F.col(label_col).isin(0, 1)).select(vector_col, F.col(label_col) == 1)
    # A fixed number of sums, however many documents there are.
    found = rows.mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(2 * (1 + size + size * size))
    for row in found:
        total[row.place] = row.value
    total = total.reshape(2, -1)
    return fit_discriminant(total[:, 0], total[:, 1 : 1 + size], total[:, 1 + size :].reshape(2, size, size))


def score_quality(docs: DataFrame, model: QuadraticDiscriminant, *, vector_col: str = "statistics", into: str = "score") -> DataFrame:
    """Add the chance that each document is good, from its statistics; replaces a column ``into``."""

    @F.arrow_udf("double")
    def scored(vectors: pa.Array) -> pa.Array:
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        return pa.array(model.score(flat.reshape(-1, len(STATISTICS))))

    return docs.withColumn(into, scored(F.col(vector_col)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, by a model that saw none of the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = stored(with_statistics(docs).drop("text"), "text-statistics")
    labels = (
        read_table(spark, data_dir, "labels").where(~held_out() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
    )
    model = train_discriminant(measured.join(labels, "doc_id"))
    return score_quality(measured, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
