"""Lexical search, conversation repair and the quality classifier against plain versions."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard.llm import conversation_repair as repair
from tripyard.llm import lexical_search, quality_classifier
from tripyard.llm.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked_plainly(docs, items, top):
    counted = [(doc, Counter(terms_of(text))) for doc, text in docs]
    counted = [(doc, found, sum(found.values())) for doc, found in counted if found]
    total = sum(size for _, _, size in counted)
    holding = Counter(term for _, found, _ in counted for term in found)
    ranked = []
    for item, text in items:
        scores = []
        for doc, found, size in counted:
            length = 50 + (50 * size * len(counted)) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[term] + 1)))
                * ((10**9 * found[term]) // (1000 * found[term] + 20 * length))
                for term in set(terms_of(text)) & found.keys()
            )
            if score:
                scores.append((-score, doc))
        ranked += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(ranked)


def test_search_equals_scoring_every_document(spark, odd_dir):
    docs, items = (read_table(spark, odd_dir, name) for name in ("documents", "benchmark"))
    plain = [[tuple(row) for row in table.collect()] for table in (docs.select("doc_id", "text"), items.select("item_id", "text"))]
    found = lexical_search.rank_documents(docs, items, top=7, owners=3, set_chars=3000)
    assert sorted(map(tuple, found.collect())) == ranked_plainly(*plain, top=7)


def test_search_ties_repeats_and_nulls(spark):
    docs = spark.createDataFrame(
        [("b", "Red  fox", 1), ("a", "red, FOX!", 2), ("a", "red fox", 3), (None, "red fox", 4), ("c", None, 5), ("d", "", 6), ("e", "blue Ärmel", 7)],
        "name string, text string, rank int",
    )
    items = spark.createDataFrame([(1, "fox"), (1, "red"), (2, None), (3, "?!"), (4, "ärmel"), (None, "Ärmel")], "item_id int, text string")
    found = lexical_search.rank_documents(docs, items, id_col="name").collect()
    assert [row["name"] for row in sorted((row for row in found if row.item_id == 1), key=lambda row: row["rank"])] == ["a", "a", "b", None]
    assert [(row.item_id, row["name"]) for row in found if row.item_id != 1] == [(None, "e")]
    for some_docs, some_items in ((docs.limit(0), items), (docs, items.limit(0))):
        assert lexical_search.rank_documents(some_docs, some_items, id_col="name").collect() == []


def every_repair(rows, faults):
    """The cheapest repair, trying all edits of each row and up to one insertion at each place."""
    best = None
    for inserts in product(("", "u", "a"), repeat=len(rows) + 1):
        for edits in product("KDua", repeat=len(rows)):
            if any(fault in ("blank", "duplicate") and edit != "D" for fault, edit in zip(faults, edits)):
                continue
            cost, audit, result = 0, "", ""
            for place in range(len(rows) + 1):
                if inserts[place]:
                    cost, audit, result = cost + 3, audit + "I", result + inserts[place]
                if place < len(rows):
                    edit = edits[place]
                    cost += {"K": 0, "D": 4}.get(edit, 3) + 3 * (edit != "D" and faults[place] == "truncated")
                    audit += edit if edit in "KD" else "R"
                    result += {"K": rows[place][0][:1], "D": ""}.get(edit, edit)
            if re.fullmatch("(s?(ua)+)?", result) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


# Made-up chats: each row is a role and a text.
CHATS = [
    [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello.")],
    [("user", "Hi."), ("user", "Hi."), ("assistant", "Hello")],
    [("assistant", "Well."), ("assistant", "So."), ("system", "Stop.")],
    [("user", " "), ("critic", "No!"), ("user", "Why"), ("user", "Oh.")],
    [("system", "One."), ("system", "Two.")],
    [("user", "")],
    [("assistant", "a."), ("user", "b."), ("assistant", "c."), ("assistant", "c.")],
]


@pytest.mark.parametrize("part_rows", [1, 2, 500])
def test_repairs_are_the_cheapest_of_all(spark, part_rows):
    turns = [(chat, 2 * turn, role, text) for chat, rows in enumerate(CHATS) for turn, (role, text) in enumerate(rows)]
    frame = spark.createDataFrame(turns, "conv_id int, turn long, role string, text string").withColumn("cost", F.lit("x"))
    got = {row.conv_id: row for row in repair.conversation_digests(repair.repair_conversations(frame, part_rows=part_rows)).collect()}
    for chat, rows in enumerate(CHATS):
        faults = repair.row_faults(rows)
        assert (got[chat].cost, got[chat].audit) == every_repair(rows, faults), rows
        assert got[chat].gaps == len(rows) - 1
        assert [got[chat][name] for name in ("blank", "duplicate", "truncated")] == [faults.count(name) for name in ("blank", "duplicate", "truncated")]


def test_long_conversations_are_repaired_alike_in_any_parts(spark, odd_dir):
    turns = read_table(spark, odd_dir, "conversations").withColumn("conv_id", F.when(F.col("conv_id") % 3 > 0, F.col("conv_id") % 3))
    whole, cut = (
        repair.conversation_digests(repair.repair_conversations(turns, part_rows=rows)).orderBy("conv_id").collect() for rows in (10_000, 7)
    )
    assert len(whole) == 3 and whole == cut
    assert repair.repair_conversations(turns.limit(0)).collect() == []


def test_quality_of_held_out_documents(spark, sf001):
    labels = read_table(spark, sf001, "labels").select("doc_id", "quality")
    rows = quality_classifier.quality_scores(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and np.mean([row.predicted == row.quality for row in rows]) > 0.95


def test_quality_of_odd_texts_and_labels(spark):
    # Made-up texts: prose and shouted junk.
    texts = [f"The {n} old trees stood by the river, and nobody came." for n in range(20)] + [f"BUY {n} !!! $$$ NOW !!! $$$" for n in range(20)]
    docs = spark.createDataFrame([(text, int(n < 20)) for n, text in enumerate([*texts, None, "", "x" * 300_000])], "text string, statistics int")
    measured = quality_classifier.with_statistics(docs)
    labelled = measured.withColumn("quality", F.when(F.col("text").startswith("The"), 1).when(F.col("text").startswith("BUY"), 0))
    scores = [row.score for row in quality_classifier.score_quality(measured, quality_classifier.train_discriminant(labelled)).collect()]
    assert min(scores[:20]) > 0.5 > max(scores[20:40]) and all(0 <= score <= 1 for score in scores)
    assert scores[40] == scores[41]  # null and empty texts
    one_class = quality_classifier.train_discriminant(labelled.where("quality = 1"))
    assert {round(row.score, 6) for row in quality_classifier.score_quality(measured, one_class).collect()} == {round(21 / 22, 6)}
    assert quality_classifier.score_quality(measured.limit(0), one_class).collect() == []
    assert quality_classifier.train_discriminant(labelled.limit(0)).score(np.zeros((1, 10))).tolist() == [0.5]
