"""License notices in files, found through a positional index of rare words.

The index holds the words of known notices with their positions. In a file only the
rarest words of each notice are looked up, rare meaning found in few documents of the
whole corpus. Where several of them stand as far apart as in the notice, the file is
aligned with it, and the notice counts if its key phrases stand in their places.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table
from tripyard.llm.words import ALPHANUMERIC, Vocabulary, hash_words, in_slices
from tripyard.llm.workers import prepare_workers

#: Phrases that name a license wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: The notices' customary wording, and phrases of it that a file must have.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ["free of charge", "obtaining a copy of this software"]),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", ["apache license version 2"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ["source and binary forms"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ["with or without fee"]),
    ("gpl-3", "licensed under the gnu general public license version 3", ["gnu general public license version 3"]),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ["gnu general public license"]),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", ["gnu lesser general public license"]),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["unencumbered software"]),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ["creative commons attribution"]),
]


def _hashes(text: str) -> np.ndarray:
    return hash_words(pa.array([text]), ALPHANUMERIC)[0]


def _places(hashes: np.ndarray, offsets: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where a phrase's words stand one after the other within one text."""
    starts = np.flatnonzero(hashes[: len(hashes) - len(phrase) + 1] == phrase[0]) if len(hashes) >= len(phrase) else np.empty(0, int)
    for n, word in enumerate(phrase[1:], 1):
        starts = starts[hashes[starts + n] == word]
    same = np.searchsorted(offsets, starts, "right") == np.searchsorted(offsets, starts + len(phrase) - 1, "right")
    return starts[same]


class NoticeIndex:
    """Postings of the notices' rarest words."""

    def __init__(self, frequency: dict[int, int], rare_words: int = 5):
        self.phrases = [(_hashes(phrase), label) for phrase, label in PHRASES.items()]
        self.notices = []
        postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, (label, text, needed) in enumerate(NOTICES):
            words = _hashes(text)
            phrases = [_hashes(phrase) for phrase in needed]
            whole = np.array([0, len(words)])
            self.notices.append((label, words, [(int(_places(words, whole, phrase)[0]), phrase) for phrase in phrases]))
            seen = {int(word) for word in words if frequency.get(int(word))}  # others can't be found
            rarest = sorted(seen, key=lambda word: (frequency[word], word))[:rare_words]
            for place, word in enumerate(words.tolist()):
                if word in rarest:
                    postings[word].append((number, place))
        self.rare = Vocabulary(np.array(list(postings), np.uint64))
        self.postings = [postings[int(word)] for word in self.rare.hashes]

    def notices_in(self, words: np.ndarray, places: list[int], numbers: list[int]) -> dict[str, float]:
        """Labels of the notices in one text, with the share of their words in place."""
        votes: dict[tuple[int, int], set[int]] = defaultdict(set)
        for place, number in zip(places, numbers):
            for notice, at in self.postings[number]:
                votes[notice, place - at].add(number)
        found: dict[str, float] = {}
        for (notice, start), voters in votes.items():
            if len(voters) > 1:
                label, text, phrases = self.notices[notice]
                if all(start + at >= 0 and np.array_equal(words[start + at : start + at + len(phrase)], phrase) for at, phrase in phrases):
                    low, high = max(0, start), min(len(words), start + len(text))
                    share = float((words[low:high] == text[low - start : high - start]).mean() * (high - low) / len(text))
                    found[label] = max(found.get(label, 0.0), share)
        return found

    def scan(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_words(texts, ALPHANUMERIC)
        named: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for phrase, label in self.phrases:
            starts = _places(hashes, offsets, phrase)
            for row, start in zip((np.searchsorted(offsets, starts, "right") - 1).tolist(), starts.tolist()):
                named[row].append((start - int(offsets[row]), label))
        places, numbers = self.rare.find(hashes)
        rows = np.searchsorted(offsets, places, "right") - 1
        aligned = {}
        for row in np.unique(rows).tolist():
            low, high = np.searchsorted(rows, [row, row + 1])
            aligned[row] = self.notices_in(
                hashes[offsets[row] : offsets[row + 1]], (places[low:high] - offsets[row]).tolist(), numbers[low:high].tolist()
            )
        results = []
        for row, n_words in enumerate(np.diff(offsets).tolist()):
            hits, notices = named.get(row, []), aligned.get(row, {})
            starts, labels = [start for start, _ in hits], {label for _, label in hits}
            results.append({
                "n_words": n_words, "n_base": len(hits), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                "base_labels": ",".join(sorted(labels)), "labels": ",".join(sorted(labels | notices.keys())),
                "score": 1.0 if labels else max(notices.values(), default=0.0),
            })
        return pa.array(results, pa.struct([
            *((name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")),
            ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
        ]))


_SCAN_TYPE = "struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: string, labels: string, score: double>"


def notice_word_frequency(docs: DataFrame, *, text_col: str = "text") -> dict[int, int]:
    """In how many documents each word of the notices occurs."""
    prepare_workers(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(np.concatenate([_hashes(text) for _, text, _ in NOTICES]))
        totals = np.zeros(len(words.hashes), np.int64)
        for part in (part for batch in batches for part in in_slices(batch[0])):
            hashes, offsets = hash_words(part, ALPHANUMERIC)
            places, numbers = words.find(hashes)
            rows = np.searchsorted(offsets, places, "right") - 1
            pairs = np.unique(rows * len(totals) + numbers)
            totals += np.bincount(pairs % len(totals), minlength=len(totals))
        yield pa.RecordBatch.from_arrays([pa.array(words.hashes.view(np.int64)), pa.array(totals)], names=["word", "n"])

    counts = docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(np.int64(row.word).view(np.uint64)): row.n for row in counts.collect()}


def _scanning(index: Broadcast):
    @F.arrow_udf(_SCAN_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([index.value.scan(part) for part in in_slices(texts)])

    return scan


def find_licenses(docs: DataFrame, *, text_col: str = "text", into: str = "license") -> DataFrame:
    """Add a struct about the license notices in each text.

    ``n_base``, ``first_word`` and ``last_word`` tell how often and where (in words
    from 0) a naming phrase stands, ``base_labels`` which licenses those name,
    ``labels`` these and the licenses of aligned notices, and ``score`` how sure the
    best label is. Null and empty texts have no label and a score of 0.
    """
    index = NoticeIndex(notice_word_frequency(docs, text_col=text_col))
    return docs.withColumn(into, _scanning(docs.sparkSession.sparkContext.broadcast(index))(F.col(text_col)))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document."""
    return find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "license.*")
