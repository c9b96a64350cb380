"""Language of web pages, by fusing evidence from the text, the markup and the address.

The text speaks through byte trigrams, learned per language from labelled documents.
What a declared language and an address suffix are worth is read off the pages
themselves: how often each goes with each language of the text. A host's earlier
pages give a prior, smoothed towards its domain's and that towards the whole
collection's. Bayes' rule adds it all up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table, stored
from tripyard.llm.workers import prepare_workers

_BUCKETS = 1 << 15
#: A text counts as at most so many independent trigrams; neighbours repeat each other.
_INDEPENDENT = 40
#: Scripts, styles, comments and tags. One that never ends reaches to the end of the page, so each character is read once.
_MARKUP = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|</?[a-z!?][^>]*(?:>|\Z)")
_DECLARED = re.compile(r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)")


def _trigrams(text: str) -> np.ndarray:
    """Buckets of a text's letter trigrams, without digits, signs and repeated blanks."""
    letters = re.sub(r"[\W\d_]+", " ", text.lower()).encode()
    values = np.frombuffer(letters, np.uint8).astype(np.uint64)
    if len(values) < 3:
        return np.empty(0, np.int64)
    joined = values[:-2] * np.uint64(65536) + values[1:-1] * np.uint64(256) + values[2:]
    return ((joined * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            counts = totals.setdefault(lang.as_py(), np.zeros(_BUCKETS, np.int64))
            counts += np.bincount(_trigrams(text.as_py()), minlength=_BUCKETS)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], names=["lang", "bucket", "n"]
        )


def fit_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of labelled documents, and the log chance of each trigram bucket in each."""
    prepare_workers(docs.sparkSession)
    rows = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.mapInArrow(_count_trigrams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    table = np.full((len(languages), _BUCKETS), 0.5)
    order = pc.index_in(found["lang"], value_set=pa.array(languages, pa.string())).to_numpy()
    table[order, found["bucket"].to_numpy()] += found["n"].to_numpy()
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def _reading(logs: Broadcast):
    @F.arrow_udf("struct<declared: string, chances: array<double>>")
    def read(pages: pa.Array) -> pa.Array:
        results = []
        for page in pages:
            html = page.as_py() or ""
            declared = _DECLARED.search(html)
            found = _trigrams(_MARKUP.sub(" ", html))
            total = logs.value[:, found].sum(axis=1) * min(1, _INDEPENDENT / max(1, len(found)))
            chances = np.exp(total - total.max())
            results.append({"declared": declared[1].lower() if declared else None, "chances": chances / chances.sum()})
        return pa.array(results, pa.struct([("declared", pa.string()), ("chances", pa.list_(pa.float64()))]))

    return read


def identify_languages(
    pages: DataFrame, docs: DataFrame, *, url_col: str = "url", html_col: str = "html", smoothing: float = 5.0
) -> DataFrame:
    """Pages with ``declared`` (the markup's language), ``language`` and ``confidence`` in place of their HTML.

    These three replace columns of the same names. ``docs`` has the labelled ``text`` and
    ``lang``. Pages without text, address or declaration are judged by the evidence that
    is left. Every row stays; without any labelled document the language is null.
    """
    kept = pages.drop(html_col, "declared", "language", "confidence").columns
    languages, logs = fit_languages(docs)
    if not languages:
        nothing = F.lit(None).cast("string")
        return pages.select(*kept, nothing.alias("declared"), nothing.alias("language"), F.lit(0.0).alias("confidence"))
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    read = _reading(pages.sparkSession.sparkContext.broadcast(logs))
    seen = stored(
        pages.select(F.struct(*kept).alias("page"), host.alias("host"), read(F.col(html_col)).alias("read"))
        .select("page", "host", F.coalesce("read.declared", F.lit("")).alias("declared"), "read.chances")
        .withColumn("domain", F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0))
        .withColumn("suffix", F.substring_index("host", ".", -1)),
        "read-pages",
    )
    numbers = range(len(languages))
    chance = [F.get("chances", F.lit(n)) for n in numbers]
    vector = lambda values: F.array(*values)
    sums = lambda *keys: seen.groupBy(*keys).agg(vector([F.sum(one) for one in chance]).alias("sums"))

    def shares(column: str, prior: Column | list) -> Column:
        """Smoothed shares of the languages in a column of sums."""
        total = reduce(lambda a, b: a + b, [F.get(column, F.lit(n)) for n in numbers])
        return vector([(F.get(column, F.lit(n)) + smoothing * prior[n]) / (total + smoothing) for n in numbers])

    overall = sums().first()["sums"]
    count = sum(value or 0 for value in overall)
    everywhere = [((value or 0) + 1) / (count + len(languages)) for value in overall]
    flat = [F.lit(value) for value in everywhere]
    by_domain = sums("domain").select("domain", shares("sums", flat).alias("domain_prior"))
    hosts = sums("host", "domain").join(by_domain, "domain")
    by_host = hosts.select("host", shares("sums", [F.get("domain_prior", F.lit(n)) for n in numbers]).alias("prior"))
    worth = {key: sums(key).select(key, shares("sums", flat).alias(f"{key}_share")) for key in ("declared", "suffix")}
    joined = seen.join(by_host, "host").join(worth["declared"], "declared").join(worth["suffix"], "suffix")

    # By Bayes' rule a sign's share among pages, over the language's own, is its likelihood.
    weights = [
        F.greatest(chance[n], F.lit(1e-12)) * F.get("prior", F.lit(n))
        * F.get("declared_share", F.lit(n)) / everywhere[n] * F.get("suffix_share", F.lit(n)) / everywhere[n]
        for n in numbers
    ]
    ranked = F.array_max(vector([F.struct(weight.alias("weight"), F.lit(-n).alias("order"), F.lit(languages[n]).alias("language")) for n, weight in enumerate(weights)]))
    return joined.withColumn("total", reduce(lambda a, b: a + b, weights)).withColumn("best", ranked).select(
        "page.*", F.nullif("declared", F.lit("")).alias("declared"), "best.language", (F.col("best.weight") / F.col("total")).alias("confidence")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return identify_languages(pages, read_table(spark, data_dir, "documents"))
