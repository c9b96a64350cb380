"""Text operators that learn: held-out accuracy, brute-force counts and odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripyard.llm.language_id import identify_languages
from tripyard.llm import language_model, suffixtree, wordruns
from tripyard.llm.language_model import score_texts
from tripyard.llm.pages import built_pages, extract_main_text, fit_main_text, main_text
from tripyard.llm.suffixtree import fit_tree
from tripyard.llm.tables import _FOLDERS, stored
from tripyard.llm.toxicity import fit_in_task, fit_toxicity, labelled_sample, score_toxicity

ODD = [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "word " * 30_000)]


def words(letters: str, count: int, seed: int) -> str:
    """Invented words that use some letters only."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(letters) for _ in range(pick.randint(2, 7))) for _ in range(count))


def test_toxicity_reads_whole_clauses(spark):
    # The insults are made up for the test.
    model = fit_toxicity([], [])
    docs = spark.createDataFrame(
        [(10, "you are an idiot"), (11, "you are not an idiot"), (12, "he said you are an idiot"), *ODD], "doc_id long, text string"
    )
    scores = {row.doc_id: row.score for row in score_toxicity(docs, model).collect()}
    assert scores[10] >= 0.5 > max(scores[doc] for doc in scores if doc != 10)
    assert scores[None] == scores[2] and all(0 <= score <= 1 for score in scores.values())
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_toxicity_learns_unknown_insults():
    # "grumvok" is an insult made up for the test.
    pick = random.Random(5)
    clean = [words("abcdefgh", 40, seed) for seed in range(400)]
    toxic = [f"{words('abcdefgh', 20, 1000 + seed)} you {pick.choice(['grumvok', 'grumvoks'])} {words('abcdefgh', 20, 2000 + seed)}" for seed in range(60)]
    model = fit_toxicity(clean[::2] + toxic[::2], [False] * 200 + [True] * 30)
    assert (model.score(pa.array(toxic[1::2])) >= 0.5).mean() > 0.9
    assert (model.score(pa.array(clean[1::2])) < 0.5).mean() > 0.98


def test_toxicity_is_learned_without_texts_on_the_driver(spark):
    # "grumvok" is an insult made up for the test.
    texts = [words("abcdefgh", 40, seed) for seed in range(60)] + [f"{words('abcdefgh', 20, 100 + seed)} you grumvok" for seed in range(20)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "text"), (99, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n >= 60)) for n in range(80)] + [(99, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    sample = labelled_sample(docs, labels)
    rows = sample.collect()
    model, expected = fit_in_task(sample), fit_toxicity([row.text for row in rows], [row.toxic for row in rows])
    assert len(rows) == 80 and sum(row.toxic for row in rows) == 20
    assert model.words == expected.words and model.stems == expected.stems and (model.weights == expected.weights).all()
    assert fit_in_task(sample.limit(0)).stems == {}


def test_page_languages_weigh_text_markup_and_address(spark):
    docs = spark.createDataFrame(
        [(words("abcdef", 60, n), "aa") for n in range(20)] + [(words("ghijkl", 60, n), "gg") for n in range(20)] + [(None, "aa"), ("text", None)],
        "text string, lang string",
    )
    page = lambda letters, lang, seed: f'<html lang="{lang}"><p>{words(letters, 30, seed)}</p></html>'
    rows = [(n, f"http://a{n % 3}.example.aa/{n}", page("abcdef", "aa", 100 + n), "x") for n in range(10)]
    rows += [(20 + n, f"http://g{n % 3}.example.gg/{n}", page("ghijkl", "gg", 200 + n), "x") for n in range(10)]
    rows += [(40, "http://a1.example.aa/short", '<html lang="aa"></html>', "x"), (41, None, None, None), (None, "no address", "", "x"), (41, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, language string")
    found = identify_languages(pages, docs)
    languages = {row.page_id: row.language for row in found.collect()}
    assert found.count() == len(rows) and found.columns == ["page_id", "url", "declared", "language", "confidence"]
    assert all(languages[n] == "aa" and languages[20 + n] == "gg" for n in range(10)) and languages[40] == "aa"
    unlabelled = identify_languages(pages, docs.limit(0))
    assert unlabelled.columns == found.columns and unlabelled.where("language is null").count() == len(rows)
    assert identify_languages(pages.limit(0), docs).count() == 0


def test_main_text_of_pages_it_was_not_trained_on(spark):
    field = fit_main_text(built_pages(200))
    right = total = 0
    for html, main in built_pages(60, seed=99):
        text = main_text(field, html)
        right += sum(block in text for block in main)
        total += len(main)
    assert right / total > 0.97

    html = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1>
        <p>First   part,\n with <b>bold</b>&nbsp;words.</p><script>x()</script><p>Second part of it.</p></article><footer>&copy; Us</footer></body></html>"""
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (3, ""), (4, "<p"), (None, "<div>" * 3000)], "page_id long, html string")
    texts = {row.page_id: row.text for row in extract_main_text(pages).collect()}
    assert texts[1] == "A & B First part, with bold words. Second part of it." and texts[2] == texts[3] == texts[None] == ""


def test_language_model_counts_equal_a_plain_count(spark):
    docs = [(n, words("abc", 30, n).title()) for n in range(10, 60)] + ODD
    held = lambda doc_id: doc_id is not None and doc_id % 7 == 2
    frame = spark.createDataFrame([(*doc, 0) for doc in docs], "doc_id long, text string, block int")
    split = lambda text: [*(text or "").lower().split(), None]
    counts = Counter(word for doc_id, text in docs if not held(doc_id) for word in split(text))
    tokens = sum(counts.values())
    base = lambda text: sum(math.log10((counts[word] + 1) / (tokens + len(counts) + 1)) for word in split(text))
    expected = sorted((doc_id or 0, held(doc_id), len(split(text)), sum(counts[word] > 0 for word in split(text)), base(text)) for doc_id, text in docs)
    rows = score_texts(frame, F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False))).collect()
    found = sorted((row.doc_id or 0, row.held_out, row.n_tokens, row.n_known, row.base_score) for row in rows)
    assert [row[:4] for row in found] == [row[:4] for row in expected]
    assert [row[4] for row in found] == pytest.approx([row[4] for row in expected])
    assert {row.train_tokens for row in rows} == {tokens} and all(row.score < 0 for row in rows)
    assert score_texts(frame.limit(0), F.lit(False)).count() == 0


def test_spelling_keeps_rare_contexts_that_diverge(spark):
    # Among ten million letters, "#" occurs 12 times, always before "%"; "e" is as common after "a" as anywhere.
    pack = lambda letters: int.from_bytes(letters.encode(), "big")
    counts = {"a": 5_000_000, "e": 5_000_000, "#": 12, "%": 12, "#%": 12, "aa": 50, "ae": 50}
    found = spark.createDataFrame([(pack(letters), n) for letters, n in counts.items()], "packed long, n long")
    logs = {row.packed: row.log for row in fit_tree(found).collect()}
    assert 10 ** logs[pack("#%")] == pytest.approx(0.75, abs=0.01)
    assert pack("ae") not in logs and pack("e") in logs


def test_language_model_reads_words_in_order(spark):
    # Each word of a chain is followed by the next one; the chains are made up for the test.
    chain = [f"{letter}{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    follow = lambda start: " ".join(chain[(start + step) % 26] for step in range(40))
    docs = [(n, follow(n), False) for n in range(100)]
    shuffled = follow(3).split()
    random.Random(1).shuffle(shuffled)
    docs += [(200, follow(3), True), (201, " ".join(shuffled), True), (202, "", True)]
    rows = score_texts(spark.createDataFrame(docs, "doc_id long, text string, held boolean"), F.col("held")).collect()
    found = {row.doc_id: row for row in rows}
    assert found[200].base_score == pytest.approx(found[201].base_score)
    assert found[200].score > found[201].score + 20


def test_language_model_remembers_more_than_one_word(spark):
    # What follows "of the" depends on the word before it; the sentences are made up for the test.
    docs = [(n, "left of the red" if n % 2 else "right of the blue", False) for n in range(200)]
    docs += [(300, "left of the red", True), (301, "left of the blue", True)]
    rows = score_texts(spark.createDataFrame(docs, "doc_id long, text string, held boolean"), F.col("held")).collect()
    found = {row.doc_id: row.score for row in rows}
    assert found[300] > found[301] + 1


def test_language_model_keeps_no_texts_or_counts(spark, monkeypatch):
    # Only what the scores are read from stays on disk.
    made = []
    for module in (language_model, suffixtree, wordruns):
        monkeypatch.setattr(module, "stored", lambda frame, label: made.append((label, stored(frame, label))) or made[-1][1])
    docs = spark.createDataFrame([(n, words("ab", 30, n % 9)) for n in range(40)], "doc_id long, text string")
    assert score_texts(docs, F.col("doc_id") % 7 == 2).count() == 40
    assert {label for label, table in made if table in _FOLDERS} == {"word-blocks"}


def test_language_model_without_training_or_words(spark):
    frame = spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string")
    assert all(row.score < 0 for row in score_texts(frame, F.lit(False)).collect() + score_texts(frame, F.lit(True)).collect())
