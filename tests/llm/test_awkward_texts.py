"""Texts that once stopped an operator, cost it too much time, or were misjudged."""

from __future__ import annotations

import time
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from tripyard.llm import language_id, licenses, pages, pii, quality
from tripyard.llm.neardup import without_near_duplicates
from tripyard.llm.tables import read_table
from tripyard.llm.toxicity import fit_toxicity

ARTICLE = "The old harbour was quiet that morning, and the boats lay still in the fog."


def test_near_copies_go_by_text_not_by_id(spark):
    long = " ".join(f"word{n}" for n in range(60))
    rows = [(1, long), (1, f"{long} x"), (5, f"{long} y"), (5, "something else altogether"), (None, f"{long} z"), (None, None), (7, ""), (7, "")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert len([row for row in kept if (row.text or "").startswith("word0")]) == 1
    assert {row.text for row in kept} >= {"something else altogether", None, ""} and len(kept) == 4


# The addresses and numbers here are made up for the test.
def test_personal_data_in_numbers_of_any_length_and_count(spark):
    many = " ".join(f"a{n}@b.example" for n in range(20_000))
    docs = spark.createDataFrame([("1.2.3." + "9" * 45,), ("00010.0.255.1 1.2.3.256",), (many,)], "text string")
    start = time.monotonic()
    counts = [row[0] for row in pii.find_personal_data(docs).select(F.size(F.filter("spans", lambda span: span["kind"] != "secret"))).collect()]
    assert counts == [0, 1, 20_000]
    assert [row.text for row in pii.redact(docs).collect()][2] == " ".join(["[EMAIL]"] * 20_000)
    assert time.monotonic() - start < 60


def certain_spans(text):
    """Personal data of the certain kinds, by patterns read from the left without retries."""
    digits = lambda value: [int(digit) for digit in value if digit.isdigit() and digit.isascii()]

    def luhn(value):
        doubled = [digit * (1 + place % 2) for place, digit in enumerate(reversed(digits(value)))]
        return sum(digit - 9 * (digit > 9) for digit in doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda value: True),
        "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda value: all(int(part) <= 255 for part in value.split("."))),
        "card": (r"[0-9](?:[ -]?[0-9])+", lambda value: 12 <= len(digits(value)) <= 19 and luhn(value)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
    }
    spans = [
        (found.start(), place, f"{kind}:{found.start()}:{found.end()}")
        for place, (kind, (pattern, holds)) in enumerate(kinds.items()) for found in regex.finditer(pattern, text) if holds(found[0])
    ]
    return ",".join(span for _, _, span in sorted(spans))


def test_certain_personal_data_equals_a_plain_search(spark, odd_dir):
    texts = {row.doc_id: row.text or "" for row in read_table(spark, odd_dir, "documents").collect()}
    for row in pii.personal_data_report(spark, odd_dir).collect():
        assert row.base_sha256 == sha256(certain_spans(texts[row.doc_id]).encode()).hexdigest(), row.doc_id


@pytest.mark.parametrize("opening", ["<html><title>x</title><nav><a href='/'>Home</a></nav>", "<head><title>x</title><link rel='icon'>", "<head><meta name='a'></head><body>"])
def test_pages_need_not_close_their_head(opening):
    field = pages.fit_main_text(pages.built_pages())
    assert pages.main_text(field, f"{opening}<article><p>{ARTICLE}<p>{ARTICLE}</article>") == f"{ARTICLE} {ARTICLE}"


def test_markup_that_never_closes_is_read_once():
    field = pages.fit_main_text(pages.built_pages(60))
    start = time.monotonic()
    pages.main_text(field, "<div>x" * 100_000)
    pages.main_text(field, "<div class='a b'><b>x" * 30_000 + "</i></section>" * 30_000)
    for opening in ("<", "<a", "<!--", "<script>"):
        language_id._MARKUP.sub(" ", opening * 200_000)
    assert time.monotonic() - start < 40


NOTICES = ["© 2020 Example. All rights reserved.", "Sign in or register", "Please accept all cookies.", "Alle Rechte vorbehalten.", "Lire la suite", "Nuestra política de privacidad."]
PROSE = ["The design in the museum is beautiful and old.", "He keeps a catalog in the kitchen drawer.", "Bake the cookies for ten minutes until brown.", "The sign in the window said that they were closed."]


def test_notices_go_and_prose_stays(spark):
    docs = spark.createDataFrame([("\n".join([*PROSE * 3, notice]),) for notice in NOTICES], "text string")
    cleaned = quality.clean_lines(docs).collect()
    assert [row.cleaned for row in cleaned] == ["\n".join(PROSE * 3)] * len(NOTICES)


def test_threats_are_aimed_at_people():
    # Made-up sentences, scored without any training.
    scores = fit_toxicity([], []).score(pa.array(["I will kill you", "kill the process and restart the server", "he said he will kill you"]))
    assert scores[0] > 0.5 > max(scores[1:])


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, page_id long, url string, text string, html string")
    assert quality.clean_lines(nothing).collect() == []
    assert licenses.find_licenses(nothing).collect() == []
    assert pages.extract_main_text(nothing).collect() == []
    assert pii.redact(nothing).collect() == []
