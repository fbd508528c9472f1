"""Packing into shards and mixing sources on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermocline.llm.mixing import mix_documents, mix_plan, permuted, targets
from thermocline.llm.sharding import pack, shard_by_size


def test_best_fit_decreasing():
    assert pack([4, 8, 1, 4, 2, 1], 10) == [1, 0, 1, 1, 0, 1]
    sizes = np.random.default_rng(1).integers(1, 50, 300).tolist()
    bins = pack(sizes, 100)
    assert np.bincount(bins, sizes).max() <= 100 and max(bins) + 1 <= np.ceil(sum(sizes) / 100) * 11 / 9 + 1


def test_shards_are_even_and_keep_groups(spark):
    rows = spark.range(3000).select(
        "id",
        F.when(F.col("id") % 7 > 0, 10 + F.col("id") % 90).alias("size"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 1000).cast("string")).alias("content"),
        F.lit("x").alias("shard"),
    )
    placed = shard_by_size(rows, 8, "id", "size", "content").toPandas()
    sizes = placed.fillna({"size": 0}).groupby("shard")["size"].sum()
    assert len(placed) == 3000 and len(sizes) == 8 and sizes.max() <= 1.02 * sizes.min()
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in placed.groupby("shard"))
    small = placed[placed["content"] != "hot"]
    assert small.groupby("content")["shard"].nunique().max() == 1
    assert shard_by_size(rows.limit(0), 8, "id", "size", "content").count() == 0


def test_targets_and_permutation():
    assert targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert targets([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert targets([0, 0], [5, 2]) == [0, 0] and targets([], []) == []
    for size in (1, 2, 3, 100, 1025):
        assert sorted(permuted(np.arange(size), size, 9)) == list(range(size))


def test_mix_reaches_its_targets(spark):
    sources = ["a", "b", "c", None]
    rows = [(n, " ".join(f"{n}.{i}" for i in range(n % 500)), sources[n % 4], 1) for n in range(400)] + [(400, None, "a", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    laid, taken = mix_plan(documents)
    assert laid.count() == 401
    goals = {r["source_no"]: r["target"] for r in laid.select("source_no", "target").distinct().collect()}
    words = {r[0]: r[1] for r in taken.groupBy("source_no").agg(F.sum("words")).collect()}
    assert all(abs(words[n] - goal) <= 256 for n, goal in goals.items())
    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns
    out = mixed.collect()
    assert sum(len(r["text"].split()) for r in out) == sum(words.values())
    assert all(word.startswith(f"{r['doc_id']}.") for r in out for word in r["text"].split()[:3])
    assert mix_documents(documents.limit(0)).count() == 0
