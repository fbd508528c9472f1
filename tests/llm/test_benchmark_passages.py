"""Passages of benchmark items in documents, against a plain search of all windows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from thermocline.llm.benchmark_passages import cut_passages, find_passages
from thermocline.llm.queries import contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
ITEMS = [
    (1, "One two, three four FIVE six; seven eight nine ten eleven twelve."),
    (2, "short é item"),
    (3, "Three four five six seven eight nine ten eleven twelve thirteen"),
    (4, None),
    (5, " ... "),
    (2, "short é item"),
    (6, "a a a a a a a a a a a"),
]


def _documents():
    rng = random.Random(4)
    words = ["one", "Two", "three", "item", "é", "short", "a", "Ünder", "x1"]
    texts = [
        None,
        "",
        "?!",
        "One two three four five six seven eight nine ten",
        "zero one two three four five six seven eight nine",
        "Ä b: one\ttwo  three-four five six seven EIGHT nine ten eleven twelve thirteen, short É item short é item!",
        "shorts é item",
        "a " * 40,
        "filler words " * 200_000 + "short é item",
        *[" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(60)],
    ]
    return [*enumerate(texts), (3, texts[3]), (None, "short é item")]


def _plain(text: str | None, items) -> tuple[int, int, list[str]]:
    words = WORD.findall((text or "").translate(UPPER))
    hit, found = set(), set()
    for item, item_text in items:
        wanted = WORD.findall((item_text or "").translate(UPPER))
        for at in range(max(1, len(wanted) - 9)) if wanted else ():
            window = wanted[at : at + 10]
            for start in range(len(words) - len(window) + 1):
                if words[start] == window[0] and words[start : start + len(window)] == window:
                    hit.update(range(start, start + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def _store(spark, folder, documents, items=ITEMS):
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_contaminated_documents(spark, tmp_path):
    documents = _documents()
    got = contaminated_documents(spark, _store(spark, tmp_path, documents)).collect()
    expected = []
    for doc_id, text in documents:
        n_words, n_hit, found = _plain(text, ITEMS)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(found), digest, n_hit > 0))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


@pytest.mark.parametrize("windows_at_once", [100, 3])
def test_passages_lie_in_the_original(spark, windows_at_once):
    text = "Ä b: one\ttwo  three-four five six seven EIGHT nine ten eleven twelve thirteen, or short É  item."
    # The names of two columns are those that the search adds.
    documents = spark.createDataFrame([(1, text, 7, "x"), (2, "short, é item?", 7, "y")], "doc_id long, body string, n_words int, passages string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_passages(documents, items, "body", windows_at_once=windows_at_once)
    rows = found.withColumn("rest", cut_passages(F.col("body"), F.col("passages"))).orderBy("doc_id").collect()
    pieces = {(p["item"], text[p["begin"] : p["end"]]) for p in rows[0]["passages"]}
    assert pieces == {
        ("1", "one\ttwo  three-four five six seven EIGHT nine ten eleven twelve"),
        ("3", "three-four five six seven EIGHT nine ten eleven twelve thirteen"),
    }
    assert [row["rest"] for row in rows] == ["Ä b: , or short É  item.", "?"]


def test_empty_tables(spark, tmp_path):
    assert contaminated_documents(spark, _store(spark, tmp_path / "a", [])).count() == 0
    clean = contaminated_documents(spark, _store(spark, tmp_path / "b", [(1, "short é item")], [])).collect()
    assert [(row["n_words"], row["n_hit"], row["contaminated"]) for row in clean] == [(3, 0, False)]
