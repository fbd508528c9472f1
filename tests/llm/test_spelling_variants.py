"""Spelling variants against a comparison of all pairs of words. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from thermocline.llm.spelling_variants import count_words, trie_nodes, variant_forms


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain(words: dict[str, int], ratio: int = 10) -> set[tuple]:
    near = {a: [b for b in words if _near(a, b)] for a in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        if best is not None and words[best] >= ratio * words[word]:
            form[word] = best
    rows = set()
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return rows


def _check(spark, words: dict[str, int]) -> None:
    got = variant_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(got) == len(words) and {tuple(row) for row in got} == _plain(words)


def test_variants_of_random_words(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("aabéÿ", k=rng.randrange(1, 12))): rng.choice([2, 3, 20, 30, 300, 4000]) for _ in range(700)}
    _check(spark, words)


def test_chains_ties_runs_and_long_words(spark):
    long = "ab" * 5000
    words = {"aaaaaaaa": 5, "aaaaaaa": 50, "aaaaaab": 500, "aaaaabb": 5000, "letters": 90, "lettera": 90, "lettern": 9}
    rows = {word: n for word, n in words.items()}
    _check(spark, rows | {"alone": 3, "ÿÿÿÿÿÿÿ": 2, "ÿÿÿÿÿÿÿÿ": 20})
    got = variant_forms(spark.createDataFrame([(long, 30), (long[:-1], 3)], "word string, n long")).collect()
    assert {(row["word"] == long, row["form"] == long, row["n_near"]) for row in got} == {(True, False, 1), (False, True, 1)}


def test_words_are_whole_runs(spark):
    texts = ["Letters lettersX, LETTERS-étéÉtéé x×x÷xyzz letters1letters", None, "", "short wordss wordss", "wordsss " * 3, "wordsss " * 3]
    documents = spark.createDataFrame([(text, 1) for text in texts], "text string, word int")
    expected = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        expected.update(run for run in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(run) >= 7)
    assert {tuple(row) for row in count_words(documents).collect()} == {(word, n) for word, n in expected.items() if n >= 2}
    assert variant_forms(count_words(documents.limit(0))).count() == 0


def test_nodes_are_shared_by_equal_beginnings_alone():
    words = sorted({"".join(random.Random(i).choices("abé", k=i % 13)) for i in range(400)})
    number = {}
    for word, nodes in zip(words, trie_nodes(iter(words), 1 << 62), strict=True):
        assert len(nodes) == len(word) + 1
        assert all(number.setdefault(word[:depth], node) == node for depth, node in enumerate(nodes))
    assert len(set(number.values())) == len(number)
