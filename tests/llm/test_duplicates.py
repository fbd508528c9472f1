"""Exact copies, similar documents and near-duplicate vectors against brute force."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermocline.llm.components import connected_components
from thermocline.llm.embedding_neighbours import near_duplicate_vectors
from thermocline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from thermocline.llm.ngram_join import drop_similar_documents, similar_documents

SCHEMA = "doc_id long, text string, keep_id string, length int"


def components(count, linked):
    label = list(range(count))
    for a, b in itertools.combinations(range(count), 2):
        if linked(a, b):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return label


def test_exact_duplicates(spark):
    rows = [(5, "a  b"), (3, "a\tb"), (4, "a b c"), (7, None), (6, ""), (8, "A b"), (9, "x" * 300_000), (9, "x" * 300_000)]
    documents = spark.createDataFrame([(*row, "k", 1) for row in rows], SCHEMA)
    found = sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(documents).collect())
    assert found == [
        (3, 3, 2, True), (4, 4, 1, True), (5, 3, 2, False), (6, 6, 2, True), (7, 6, 2, False), (8, 8, 1, True),
        (9, 9, 2, True), (9, 9, 2, True),
    ]
    kept = drop_exact_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 6, 8, 9, 9]


def test_similar_documents(spark):
    rng = np.random.default_rng(4)
    texts = [None, "", " \n", "one two", "ONE  two", "one two three"]
    for _ in range(12):
        words = [f"w{n}" for n in rng.integers(0, 500, rng.integers(20, 400))]
        for changes in (0, 1, 2, 6, 15):
            copy = list(words)
            for at in rng.integers(0, len(copy), changes):
                copy[at] = "new"
            texts.append(" ".join(copy))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for text in texts]
    expected = components(
        len(sets), lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    )
    documents = spark.createDataFrame([(n, text, "k", 1) for n, text in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in similar_documents(documents).collect()}
    assert [found[n]["component_id"] for n in range(len(texts))] == expected
    assert [found[n]["n_shingles"] for n in range(len(texts))] == [len(s) for s in sets]
    kept = [r["doc_id"] for r in drop_similar_documents(documents).collect()]
    assert sorted(kept) == sorted(set(expected))


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    vectors = [c + spread * rng.standard_normal(16) for c in centres for spread in (0, 0.05, 0.1, 0.2)]
    vectors = [[float(np.float32(x)) for x in v] for v in vectors]
    vectors += [vectors[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    usable = {n: np.array(v) / np.linalg.norm(v) for n, v in enumerate(vectors[:161])}
    links = {n: {m for m in usable if m != n and usable[n] @ usable[m] >= 0.95} for n in usable}
    found = {r["vec_id"]: r for r in near_duplicate_vectors(rows).collect()}
    assert len(found) == len(vectors)
    total = sum(map(len, links.values()))
    assert 0.9 * total <= sum(r["n_links"] for r in found.values()) <= total
    assert all(found[n]["n_links"] <= len(links.get(n, ())) for n in found)
    assert found[160]["component_id"] == 0 and not found[160]["kept"]
    assert all(found[n]["kept"] for n in range(161, len(vectors)))


@pytest.mark.parametrize("length", [1, 2, 40])
def test_components_of_a_chain(spark, length):
    edges = spark.range(length).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in connected_components(edges).collect()} == {0}
    assert connected_components(edges).count() == length + 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(none).count() == similar_documents(none).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
