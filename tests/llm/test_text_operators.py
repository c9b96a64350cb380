"""Text operators on small built tables: brute-force comparisons and odd rows."""

from __future__ import annotations

import os
import random
import zlib

import pyarrow as pa
import pytest

from corpus_pipeline import drop_near_duplicates
from tripyard.llm import packing
from tripyard.llm.decontaminate import decontaminate, match_benchmark
from tripyard.llm.licenses import find_licenses
from tripyard.llm.neardup import near_duplicates
from tripyard.llm.packing import Example, Limits, pack, pack_documents
from tripyard.llm.pii import find_personal_data, redact
from tripyard.llm.quality import clean_lines, measure_text

ODD = [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "word " * 30_000)]


def table(spark, rows):
    """Documents with an extra column whose name operators might want for themselves."""
    return spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, spans string")


def sentence(seed: int, length: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefg") for _ in range(pick.randint(1, 3))) for _ in range(length)]


def test_benchmark_hits_equal_a_search_for_every_window(spark):
    items = [(1, " ".join(sentence(1, 30))), (2, " ".join(sentence(2, 13))), (3, "Short item!"), (None, "no id here"), (5, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    first, second = sentence(1, 30), sentence(2, 13)
    docs = [
        (10, " ".join(["start", *first[5:22], "end"])), (11, " ".join([*first[:12], "x", *first[12:24]])),
        (12, " ".join([*second, *second]).upper()), (13, "a short, item and NO ID here"), *ODD,
    ]
    found = {(row.doc_id, row.overlap.n_hit, tuple(row.overlap["items"])) for row in match_benchmark(table(spark, docs), benchmark, into="overlap").collect()}
    assert {(10, 17, ("1",)), (11, 0, ()), (12, 26, ("2",)), (13, 5, ("", "3")), (None, 0, ()), (3, 0, ())} <= found
    in_blocks = match_benchmark(table(spark, docs), benchmark, into="overlap", block_chars=20).collect()
    assert {(row.doc_id, row.overlap.n_hit, tuple(row.overlap["items"])) for row in in_blocks} == found
    assert match_benchmark(table(spark, docs), benchmark.limit(0)).where("overlap.n_hit > 0").count() == 0


def test_decontamination_drops_or_cuts(spark):
    benchmark = spark.createDataFrame([(1, " ".join(sentence(1, 13)))], "item_id long, text string")
    passage, rest = " ".join(sentence(1, 13)), " ".join(f"w{n}" for n in range(400))
    kept = decontaminate(table(spark, [(21, passage), (22, f"{rest} {passage} end."), (23, rest), *ODD]), benchmark)
    texts = {row.doc_id: row.text for row in kept.collect()}
    assert 21 not in texts and texts[22] == f"{rest} end." and texts[23] == rest
    assert kept.count() == 2 + len(ODD) and kept.columns == ["doc_id", "text", "spans"]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_an_exact_join(spark, size):
    docs = list(ODD)
    for family in range(12):
        base = sentence(family, 60 + family)
        for copy in range(12):
            words = list(base)
            for place in random.Random(100 * family + copy).sample(range(len(base)), copy % 6):
                words[place] = f"new{copy % 7}"
            docs.append((100 * family + copy + 10, " ".join(words)))
    sets = []
    for _, text in docs:
        words = (text or "").split()
        sets.append({tuple(words[at : at + size]) for at in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(doc[0] for doc, own in zip(docs, group) if own == g) for g in set(group) if docs[g][0] is not None}
    expected = sorted((doc[0] or 0, len(shingles), least.get(g) or 0) for doc, shingles, g in zip(docs, sets, group))
    rows = near_duplicates(table(spark, docs), shingle_words=size).collect()
    assert sorted((row.doc_id or 0, row.n_shingles, row.component_id or 0) for row in rows) == expected
    assert near_duplicates(table(spark, [])).count() == 0


def test_scattered_changes_make_no_near_duplicate(spark):
    base = [f"word{place}" for place in range(1000)]
    changed = [f"new{place}" if place % 25 == 12 else word for place, word in enumerate(base)]
    docs = table(spark, [(1, " ".join(base)), (2, " ".join(changed)), (3, " ".join(base[:990]))])
    assert {row.doc_id for row in drop_near_duplicates(spark, docs, "").collect()} == {1, 2}


def test_personal_data_is_found_and_redacted(spark):
    # All addresses and numbers here are made up for the test.
    text = "é mail a.b@c-d.example.org_x@y.zz, host 10.0.0.255 or 1.2.3.256, card 4111 1111 1111 1111, call +1 (743) 555-3824."
    docs = table(spark, [(21, text), (6, "9" * 50_000), (7, "a" * 200_000), *ODD])
    spans = {row.doc_id: row.found for row in find_personal_data(docs, into="found").collect()}
    assert [(span.kind, text[span.start : span.end]) for span in spans[21] if span.kind in ("email", "ip", "card", "phone")] == [
        ("email", "a.b@c-d.example.org"), ("email", "_x@y.zz"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (743) 555-3824"),
    ]
    assert all(not spans[doc] for doc, _ in ODD)
    cleaned = {row.doc_id: row.text for row in redact(docs).collect()}
    assert cleaned[21].startswith("é mail [EMAIL][EMAIL], host [IP] or 1.2.3.256, card [CARD], call [PHONE]")
    assert cleaned[2] == "" and cleaned[5] == dict(ODD)[5]


def test_quality_counts_repeats_and_drops_bad_lines(spark):
    run = "one two three four five six."
    docs = table(spark, [(21, f"{run}\n{run}\nHome | News | About | Contact\nA last good sentence ends here."), *ODD])
    row = measure_text(docs).where("doc_id = 21").first().measures
    assert (row.n_words, row.n_dup_lines, row.n_symbols, row.n_repeat_words) == (25, 1, 3, 12)
    cleaned = {row.doc_id: row.cleaned for row in clean_lines(docs).collect()}
    assert cleaned[21] == f"{run}\n{run}\nA last good sentence ends here." and cleaned[2] == "" and cleaned[None] is None


def test_license_notices_are_aligned_by_position(spark):
    docs = table(spark, [
        (10, "See: Released under the MIT License."), (11, "Redistribution and use in source and binary forms, with or without modification, are permitted"),
        (12, "binary forms of modification, redistribution permitted"), *ODD,
    ])
    found = {row.doc_id: row.license for row in find_licenses(docs).collect()}
    assert (found[10].base_labels, found[10].first_word, found[10].n_base) == ("mit", 2, 1)
    assert (found[11].base_labels, found[11].labels) == ("", "bsd") and found[12].labels == "" and found[None].n_words == 0


@pytest.mark.parametrize("cut", [True, False])
def test_packing_places_every_token_once_within_all_limits(cut):
    pick = random.Random(3)
    examples = [Example(key, 0, size := pick.randint(1, 100), pick.randint(0, min(size, 80))) for key in range(900)]
    limits = Limits(tokens=128, segments=5, loss_tokens=80)
    sequences = list(pack(iter(examples), limits, cut=cut))
    for parts in sequences:
        assert 0 < len(parts) <= 5 and sum(part.tokens for part in parts) <= 128 and sum(part.loss for part in parts) <= 80
    placed = sorted((part.key, place) for parts in sequences for part in parts for place in range(part.start, part.start + part.tokens))
    assert placed == [(example.key, place) for example in examples for place in range(example.tokens)]


def test_packed_pieces_rebuild_each_documents_tokens(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = [(10, "It's a test, isn't it? Ça va: 123 <|endoftext|>"), *ODD[1:4], ODD[6]]
    pieces = pack_documents(table(spark, docs), tokenizer_file=path).collect()
    tokenizer.encode_special_tokens = True
    for doc_id, text in docs:
        own = sorted((piece for piece in pieces if piece.doc_id == doc_id), key=lambda piece: piece.start)
        ids = [number for piece in own for number in piece.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(piece.ids_crc32 == zlib.crc32(b"".join(n.to_bytes(4, "little") for n in piece.ids)) for piece in own)


def test_a_worker_encodes_each_word_once_over_all_its_tasks(monkeypatch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = []
    encode_words = packing.encode_words
    monkeypatch.setattr(packing, "encode_words", lambda tokenizer, words: (encoded.extend(words.to_pylist()), encode_words(tokenizer, words))[1])
    packing._load_encoder.cache_clear()
    first, second = (packing.worker_encoder(tokenizer, 2).encode(pa.array(["one two", text])).to_pylist() for text in ("two", "three"))
    assert encoded == ["one", "two", "three"] and first[0] == second[0]


def test_words_that_differ_in_case_and_punctuation_are_encoded_once(monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    encoded = []
    encode = packing.RunEncoder.encode
    monkeypatch.setattr(packing.RunEncoder, "encode", lambda self, runs: (encoded.extend(runs.to_pylist()), encode(self, runs))[1])
    texts = ["Été été, ÉTÉ?! été", "It's don't, İstanbul e\u0301. a.\u0338 \x01 x\x01 b2. a</w> word… ß! ª. K. '' <|endoftext|>", None, "one. two"]
    found = packing.TextEncoder(tokenizer, 2).encode(pa.array(texts)).to_pylist()
    assert found == [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
    assert encoded.count("été") == 1 and len(encoded) == len(set(encoded))
