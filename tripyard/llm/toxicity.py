"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become a few symbols: insult, threat, target, negation, reported speech or
anything else. Small transducers rewrite insults and threats by what stands
around them in the clause: aimed at someone, negated, quoted from someone. One reads
a clause from its end, since a threat comes before its target; the composition of the
others then reads it from the start. A document's score weighs the kinds of
matches it holds, never a lone word outside its clause.

The insult lexicon is learned: word stems that labelled toxic documents share and
other labelled documents lack join the built-in words. The weight of each kind of
match is a logistic regression on the same labels.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table
from tripyard.llm.words import SPACED, hash_words, in_slices, mix
from tripyard.llm.workers import prepare_workers

#: Words of each symbol, in English, German, French and Spanish.
INSULTS = """idiot moron stupid loser scum trash pathetic disgusting worthless clown dumb imbecile
    dummkopf trottel abschaum connard imbécile crétin estúpido imbécil basura""".split()
THREATS = """kill hurt destroy strangle murder töten umbringen vernichten tuer frapper détruire
    matar golpear destruir""".split()
TARGETS = "you your yourself du dich dein ihr tu toi vous tú usted ustedes".split()
NEGATIONS = "not never isn't aren't don't nicht kein keine niemals jamais nunca jamás".split()
REPORTS = "said says wrote quoted called sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

_OTHER = "."
_LETTERS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:,\n]+")
_STEM_LENGTHS = range(4, 10)
#: Evidence (log odds) of a built-in word that the labelled texts say nothing about.
_BUILT_IN = 4.0

Transducer = dict[tuple[int, str], tuple[int, str]]


def rewriting_after(marker: str, reach: int, rewrites: dict[str, str], alphabet: str) -> Transducer:
    """A transducer that rewrites symbols up to ``reach`` words after a marker."""
    arcs = {}
    for state in range(reach + 1):
        for symbol in alphabet:
            following = reach if symbol == marker else max(0, state - 1)
            arcs[state, symbol] = following, rewrites.get(symbol, symbol) if state else symbol
    return arcs


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that feeds the output of the first into the second."""
    numbers, arcs, todo = {(0, 0): 0}, {}, [(0, 0)]
    alphabet = {symbol for _, symbol in first}
    for a, b in todo:
        for symbol in alphabet:
            next_a, middle = first[a, symbol]
            next_b, out = second[b, middle]
            if (next_a, next_b) not in numbers:
                numbers[next_a, next_b] = len(numbers)
                todo.append((next_a, next_b))
            arcs[numbers[a, b], symbol] = numbers[next_a, next_b], out
    return arcs


def translate(transducer: Transducer, symbols: Iterable[str]) -> list[str]:
    """What a transducer makes of a row of symbols."""
    state, made = 0, []
    for symbol in symbols:
        state, out = transducer[state, symbol]
        made.append(out)
    return made


#: i insult, h threat, t target, n negation, r report; I, H aimed at a target; x negated; q reported.
_ALPHABET = "ihtnr.IHxq"
#: Reads a clause from its end: a threat is aimed at the target that follows it, as in "kill you".
AIMS = rewriting_after("t", 3, {"h": "H"}, _ALPHABET)
#: Reads what that puts out from the start: an insult follows its target, as in "you idiot".
GRAMMAR = compose(
    compose(
        rewriting_after("t", 5, {"i": "I"}, _ALPHABET),
        rewriting_after("n", 3, dict.fromkeys("ihIH", "x"), _ALPHABET),
    ),
    rewriting_after("r", 8, dict.fromkeys("ihIH", "q"), _ALPHABET),
)
MATCHES = "ihIHxq"


@dataclass
class ToxicityModel:
    """The lexicon (words and stems) and the weight of each kind of match."""

    words: dict[str, str]
    stems: dict[str, float]  # evidence of words that begin so
    weights: np.ndarray  # one for each of MATCHES, for the length, and the intercept

    def read(self, word: str) -> tuple[str, float]:
        """A word's symbol and its evidence."""
        evidence = max((self.stems.get(word[:n], 0.0) for n in _STEM_LENGTHS), default=0.0)
        symbol = self.words.get(word)
        if symbol:
            return symbol, max(evidence, _BUILT_IN)
        return ("i" if evidence else _OTHER), evidence

    def matches(self, text: str) -> list[float]:
        """The evidence of each kind of match, and the text's length on a logarithmic scale."""
        found = dict.fromkeys(_ALPHABET, 0.0)
        length = 0
        for clause in _CLAUSE_END.split(text.lower()):
            read = [self.read(word) for word in _LETTERS.findall(clause)]
            aimed = translate(AIMS, [symbol for symbol, _ in reversed(read)])[::-1]
            for out, (_, evidence) in zip(translate(GRAMMAR, aimed), read):
                found[out] += evidence
            length += len(read)
        return [*(found[kind] / _BUILT_IN for kind in MATCHES), np.log1p(length)]

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic; texts without a match share the lowest."""
        words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
        ends = np.asarray(words.offsets)
        coded = words.flatten().dictionary_encode()
        hot = np.array([any(self.read(part)[0] in "ih" for part in _LETTERS.findall(word))
                        for word in coded.dictionary.to_pylist()], bool)
        places = np.flatnonzero(hot[np.asarray(coded.indices)]) if len(coded) else []
        rows = np.unique(np.searchsorted(ends - ends[0], places, "right") - 1)
        features = np.zeros((len(texts), len(MATCHES) + 1))
        features[:, -1] = np.log1p(np.diff(ends))
        for row in rows:
            features[row] = self.matches(texts[int(row)].as_py())
        return _logistic(features, self.weights)


def _logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def fit_toxicity(texts: list[str], toxic: list[bool]) -> ToxicityModel:
    """Learn the lexicon's stems and the weights of matches from labelled texts."""
    lexicon = {word: symbol for symbol, words in (
        ("r", REPORTS), ("n", NEGATIONS), ("t", TARGETS), ("h", THREATS), ("i", INSULTS)) for word in words}
    model = ToxicityModel(lexicon, _toxic_stems(texts, toxic), np.array([3, 1, 3, 6, 1, 1, 0, -2.5]))
    if any(toxic) and not all(toxic):
        features = np.array([model.matches(text) for text in texts])
        model.weights = _fit_logistic(features, np.array(toxic, float), model.weights)
    return model


def _fit_logistic(features: np.ndarray, target: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Newton's method; a small penalty keeps kinds that the texts lack at their prior weight."""
    rows = np.column_stack([features, np.ones(len(features))])
    weights = prior.copy()
    for _ in range(30):
        chance = _logistic(features, weights)
        slope = rows.T @ (chance - target) + 0.1 * (weights - prior)
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(len(weights))
        weights = weights - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def _toxic_stems(texts: list[str], toxic: list[bool]) -> dict[str, float]:
    """Stems more frequent in toxic texts than in others, with the log odds.

    A stem must be in more toxic texts than chance explains. Copies of one text
    count once: otherwise every rare word of a popular toxic text would look like
    an insult.
    """
    kept = _without_copies(texts)
    bad, clean = Counter(), Counter()
    groups = {True: 0, False: 0}
    for row in sorted(kept, key=lambda row: not toxic[row]):
        groups[toxic[row]] += 1
        stems = {word[:n] for word in set(_LETTERS.findall(texts[row].lower())) for n in _STEM_LENGTHS if len(word) >= n}
        if toxic[row]:
            bad.update(stems)
        else:
            clean.update(stems & bad.keys())
    if not all(groups.values()):
        return {}
    needed = max(3, np.log(len(bad) + 1) / np.log(len(kept) / groups[True]))
    odds = {
        stem: float(np.log((n + 0.5) / (groups[True] + 1)) - np.log((clean[stem] + 0.5) / (groups[False] + 1)))
        for stem, n in bad.items() if n >= needed
    }
    return {stem: value for stem, value in odds.items() if value > 1.5}


def _without_copies(texts: list[str]) -> list[int]:
    """Rows of the texts that share none of three least word-pair hashes with an earlier text."""
    hashes, offsets = hash_words(pa.array(texts, pa.string()), SPACED)
    seen: dict[int, set[int]] = defaultdict(set)
    kept = []
    for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        words = hashes[start:end]
        pairs = words[:-1] * np.uint64(3) + words[1:] if len(words) > 1 else words
        least = [int(mix(pairs + np.uint64(n)).min()) for n in range(3)] if len(pairs) else []
        if not any(value in seen[n] for n, value in enumerate(least)):
            kept.append(row)
            for n, value in enumerate(least):
                seen[n].add(value)
    return kept


def labelled_sample(docs: DataFrame, labels: DataFrame, *, rows: int = 8000, longest: int = 200_000) -> DataFrame:
    """Rows of ``text`` and ``toxic`` to learn from, in order: at most ``rows``, each of at most ``longest`` characters.

    The rows with the least hash of their id are taken. A document with several
    labels counts as toxic if one of them says so; null labels and ids don't count.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return (
        docs.where(F.length("text").between(1, longest)).select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows)
        .select("text", (F.col("toxic") == 1).alias("toxic"))
    )


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, toxic = [], []
    for batch in batches:
        texts += batch["text"].to_pylist()
        toxic += batch["toxic"].to_pylist()
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit_toxicity(texts, toxic))], pa.binary())], names=["model"])


def fit_in_task(sample: DataFrame) -> ToxicityModel:
    """Learn from a ``labelled_sample`` in one task, so that only the model comes to the driver, not the texts."""
    prepare_workers(sample.sparkSession)
    found = sample.mapInArrow(_fit_sample, "model binary").first()
    return pickle.loads(found.model) if found else fit_toxicity([], [])


def _scoring(model: Broadcast):
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.value.score(part) for part in in_slices(texts)]), pa.float64())

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text", into: str = "score") -> DataFrame:
    """Add the chance that each text is toxic; an earlier column ``into`` is replaced. Null counts as empty."""
    prepare_workers(docs.sparkSession)
    return docs.withColumn(into, _scoring(docs.sparkSession.sparkContext.broadcast(model))(F.col(text_col)))


def held_out(folds: int = 5) -> F.Column:
    """Whether a document's label is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


def train_on_labels(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """A model of the labelled documents that aren't held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return fit_in_task(labelled_sample(read_table(spark, data_dir, "documents"), labels))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, by a model that saw none of the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_on_labels(spark, data_dir))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
