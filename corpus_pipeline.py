"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the documents that its predecessor kept, and ``run`` stores its
result before the next one starts, so a restart or a lost executor costs one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.decontaminate import decontaminate
from tripyard.llm.neardup import without_near_duplicates
from tripyard.llm.packing import pack_documents
from tripyard.llm.pii import redact
from tripyard.llm.tables import read_table, stored
from tripyard.llm.toxicity import score_toxicity, train_on_labels


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity grammar doesn't reject."""
    scored = score_toxicity(docs, train_on_labels(spark, data_dir), into="__toxicity")
    return scored.where("__toxicity < 0.5").drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group; documents without words stay."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without contamination; shorter benchmark passages are cut out of the rest."""
    return with_length(decontaminate(docs, read_table(spark, data_dir, "benchmark")))


def with_length(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with labels in place of personal data."""
    return with_length(redact(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, one row per piece of a document."""
    return pack_documents(docs, tokenizer_file=os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
