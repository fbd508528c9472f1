"""Phrase mining against plain counting. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from thermocline.llm.collocations import _count_phrases, _parse, chunks, mine_collocations, uncovered

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _pieces(text: str | None) -> list[list[str]]:
    return [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(UPPER))]


def _plain(documents, min_count: int, top: int) -> set[tuple]:
    total, count = Counter(), Counter()
    for lang, text in documents:
        lang = lang or "und"
        for words in _pieces(text):
            total[lang] += len(words)
            count.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    phrases = {key: f for key, f in count.items() if f >= min_count and len(key[1]) > 1}
    covered = {
        (lang, words[i : i + k])
        for (lang, words), f in phrases.items()
        for k in range(2, len(words))
        for i in range(len(words) - k + 1)
        if f >= phrases[lang, words[i : i + k]]
    }
    rows = defaultdict(list)
    for lang, words in phrases.keys() - covered:
        a = phrases[lang, words]
        cuts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
        score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
        rows[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, found in rows.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


def _documents():
    rng = random.Random(3)
    words = ["The", "the", "of", "New", "york", "é", "x-ray", "ß", "\x1c", "café", *[f"w{i}" for i in range(60)]]
    marks = [" ", "  ", "\t", ", ", "\n", " - ", ". ", " ", " ", " ", " "]

    def text(size):
        return "".join(rng.choice(words[: rng.choice([5, 12, 70])]) + rng.choice(marks) for _ in range(size))

    long = " ".join(rng.choices(words, k=5000))
    made = [(rng.choice(["en", "de", None]), text(rng.randrange(80))) for _ in range(400)]
    return [*made, ("en", None), (None, ""), ("de", " ,. "), ("en", long), ("en", long), ("fr", "same " * 3000), *[made[0]] * 30]


def test_collocations_of_random_texts(spark):
    documents = _documents()
    rows = spark.createDataFrame(documents, "lang string, text string").withColumn("times", F.lit("x"))
    for min_count, top in ((10, 25), (3, 4000)):
        got = mine_collocations(rows, min_count=min_count, top=top).collect()
        assert len(got) == len(set(got)) and {tuple(row) for row in got} == _plain(documents, min_count, top)


def test_chunks_hold_every_phrase_once():
    for _, text in _documents():
        found, expected = Counter(), Counter()
        for chunk, over in chunks(text or ""):
            words = chunk.split()
            found.update(tuple(words[i : i + 5]) for i in range(len(words) - over) if i + 5 <= len(words))
        for words in _pieces((text or "").replace("\x1c", "w")):
            expected.update(tuple(word.encode() for word in words[i : i + 5]) for i in range(len(words) - 4))
        assert Counter({tuple(w.replace(b"\x1c", b"w") for w in key): n for key, n in found.items()}) == expected


def test_chunks_are_handed_on_before_they_fill_a_worker():
    texts = [". ".join(f"w{n} x" for n in range(at, at + 100)) for at in range(0, 150_000, 100)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    found = list(_parse(iter([batch]), 4))
    assert sum(len(part) for part in found) == 150_000 and max(len(part) for part in found) < 60_000


def test_each_word_gives_one_phrase_at_most():
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de"], "chunk": ["a b ç d e f", "g h i"], "over": pa.array([2, 0], pa.int32()), "times": [3, 1]})
    all_frequent = SimpleNamespace(value=np.full(1, 2**64 - 1, np.uint64))
    found = [tuple(row.values()) for part in _count_phrases(iter([batch]), all_frequent, 6, 5) for row in part.to_pylist()]
    begun = [("en", "a b ç d e", 3), ("en", "b ç d e f", 3), ("en", "ç d e f", 3), ("en", "d e f", 3)]
    assert found == [*begun, ("de", "g h i", 1), ("de", "h i", 1)]


def test_phrases_inside_longer_ones_are_left_out(spark):
    phrases = spark.createDataFrame([("en", "a b", 3), ("en", "a b c", 2), ("de", "a b", 3), ("de", "x a b", 3)], "lang string, phrase string, f long")
    assert {(row["lang"], row["phrase"]) for row in uncovered(phrases).collect()} == {("en", "a b"), ("en", "a b c"), ("de", "x a b")}
    assert ("en", "a b") not in {(row["lang"], row["phrase"]) for row in uncovered(phrases, percent=60).collect()}


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
