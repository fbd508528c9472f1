"""Documents that share most of their word shingles, joined through count-vector trees.

The shingles of a document are hashed into groups, and the counts of the groups
bound what two documents can share. A tree over the count vectors of a whole
corpus would prune badly, as strangers have much the same counts, so only
documents with something in common meet: two similar sets always share one of
their rarest shingles. Among those who share one, count vectors link whoever may
be similar. Each neighbourhood found so is joined by its own tree of count
vectors, with exact comparison of what the tree lets pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.llm.components import connected_components
from thermocline.llm.count_tree import linked_roots, similar_enough
from thermocline.llm.hashed_words import mix, shingle_sets, text_groups
from thermocline.sources.session import materialize

WORDS = 5
PERCENT = 75
#: A shingle in this many documents of one Arrow batch is reported as common.
COMMON_IN_BATCH = 5
#: The most frequent shingles that all tasks know, to prefer rarer ones.
COMMON_SHINGLES = 200_000
POSTINGS_PER_BUCKET = 500_000
#: Group counts kept for each document, one byte each.
COUNTS = 512
#: Rows whose count vectors one task group compares.
COUNTED_ROWS = 20_000
#: Documents that one task group, and so one tree, holds.
TREE_ROWS = 1500

_POSTING = np.dtype([("shingle", "<u4"), ("size", "<u4"), ("content", "<i8")])


def content_id(shingles: np.ndarray) -> int:
    """A signed 64-bit name for a set of shingles."""
    with np.errstate(over="ignore"):
        value = int((shingles * (shingles >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64)) + len(shingles)
    return (value + 2**63) % 2**64 - 2**63


def packed_counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each group; 255 stands for that many or more."""
    groups = (shingles % np.uint64(COUNTS)).astype(np.intp)
    return np.minimum(np.bincount(groups, minlength=COUNTS), 255).astype(np.uint8).tobytes()


def _outlines(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Each document's set size, content id and counts; the first row of a batch also has its common shingles."""
    for batch in batches:
        ids, everything = batch.column("doc_id"), []
        sizes, contents, counts = [], [], []
        for _, data, offsets in text_groups(batch.column("text")):
            for shingles in shingle_sets(data, offsets, words):
                sizes.append(len(shingles))
                contents.append(content_id(shingles))
                counts.append(packed_counts(shingles))
                everything.append(shingles)
        seen, times = np.unique(np.concatenate(everything or [np.empty(0, np.uint64)]), return_counts=True)
        often = times >= COMMON_IN_BATCH
        packed = np.stack([seen[often].view(np.int64), times[often]], axis=1).astype("<i8").tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                ids,
                pa.array(sizes, pa.int64()),
                pa.array(contents, pa.int64()),
                pa.array(counts, pa.binary()),
                pa.array([packed if row == 0 else None for row in range(len(ids))], pa.binary()),
            ],
            ["doc_id", "n_shingles", "content", "counts", "common"],
        )


def _unpack_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column("common").to_pylist():
            pairs = np.frombuffer(packed, "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["shingle", "times"])


def rarest(shingles: np.ndarray, count: int, common: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The ``count`` shingles that come first when ordered by known frequency, then by hash."""
    if len(common) == 0:
        return shingles[:count]
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    frequency = np.where(common[at] == shingles, times[at], 0)
    return shingles[np.argsort(frequency, kind="stable")[:count]] if frequency.any() else shingles[:count]


def _postings(batches: Iterator[pa.RecordBatch], words: int, percent: int, buckets: int, known) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, packed by bucket.

    Sets of ``n`` items that are similar enough share one of their first
    ``n - ceil(percent * n / 100) + 1`` items in any common order.
    """
    common, times = known.value
    for batch in batches:
        for _, data, offsets in text_groups(batch.column("text")):
            chosen, sizes, contents = [], [], []
            for shingles in shingle_sets(data, offsets, words):
                if size := len(shingles):
                    chosen.append(rarest(shingles, size + percent * -size // 100 + 1, common, times))
                    sizes.append(size)
                    contents.append(content_id(shingles))
            if not chosen:
                continue
            lengths = [len(x) for x in chosen]
            hashes = np.concatenate(chosen)
            rows = np.empty(len(hashes), _POSTING)
            rows["shingle"], rows["size"] = hashes & np.uint64(0xFFFFFFFF), np.repeat(sizes, lengths)
            rows["content"] = np.repeat(contents, lengths)
            bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            present, first = np.unique(bucket[order], return_index=True)
            packed = [part.tobytes() for part in np.split(rows[order], first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(packed, pa.binary())], ["bucket", "postings"])


def _sharers(group: pa.Table) -> pa.Table:
    """Contents of compatible size that share a rare shingle, as groups named by their members."""
    rows = np.unique(np.concatenate([np.frombuffer(x, _POSTING) for x in group.column("postings").to_pylist()]))
    starts = np.ones(len(rows), bool)
    # Rows are ordered by shingle, then size; a gap in sizes that no similar pair can span starts a new group.
    starts[1:] = (rows["shingle"][1:] != rows["shingle"][:-1]) | (
        rows["size"][1:].astype(np.int64) * PERCENT > 100 * rows["size"][:-1].astype(np.int64)
    )
    first = np.flatnonzero(starts)
    members = np.diff(np.append(first, len(rows)))
    name = np.add.reduceat(mix(rows["content"].view(np.uint64)), first)
    found = np.stack([np.repeat(name.view(np.int64), members), rows["content"]], axis=1)
    found = np.unique(found[np.repeat(members > 1, members)], axis=0)
    return pa.table({"sharers": found[:, 0], "content": found[:, 1]})


def _link_by_counts(group: pa.Table) -> pa.Table:
    """Links among sharers whose counts allow enough similarity; members connected already are not compared."""
    sharers, size, content = (group.column(name).to_numpy() for name in ("comparison", "size", "content"))
    order = np.lexsort((content, size, sharers))
    sharers, size, content = sharers[order], size[order], content[order]
    counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), np.uint8).reshape(-1, COUNTS)[order]
    open_ended = (counts == 255).any(axis=1)
    root, rows, shift = np.arange(len(size)), np.arange(len(size)), 0
    left, right = np.empty(0, np.int64), np.empty(0, np.int64)
    while len(rows):
        shift += 1
        rows = rows[rows + shift < len(size)]
        rows = rows[(sharers[rows] == sharers[rows + shift]) & (100 * size[rows] >= PERCENT * size[rows + shift])]
        a = rows[root[rows] != root[rows + shift]]
        b = a + shift
        passed = open_ended[a] | open_ended[b]
        for at in range(0, len(a), 4096):
            part = slice(at, at + 4096)
            shared = np.minimum(counts[a[part]], counts[b[part]]).sum(axis=1, dtype=np.int64)
            passed[part] |= similar_enough(shared, size[a[part]] + size[b[part]], PERCENT)
        if not passed.any():
            continue
        left, right = np.concatenate([left, a[passed]]), np.concatenate([right, b[passed]])
        before = None
        while before is None or (root != before).any():
            before, least = root.copy(), np.minimum(root[left], root[right])
            np.minimum.at(root, left, least)
            np.minimum.at(root, right, least)
            root = root[root]
    linked = np.stack([content, content[root]], axis=1)[root != np.arange(len(root))]
    linked = np.unique(linked, axis=0)
    return pa.table({"a": linked[:, 0], "b": linked[:, 1]})


def _in_blocks(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Deal each key's rows into blocks of about ``most``, and repeat them for every pair of blocks.

    Adds ``block`` and ``comparison``, which names the key and the pair, and ``crossed`` where the two differ.
    """
    return (
        rows.join(rows.groupBy(key).count(), key)
        .withColumn("blocks", F.ceil(F.col("count") / most))
        .withColumn("block", F.pmod(F.xxhash64("content"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("comparison", F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("crossed", F.col("blocks") > 1)
        .drop("count", "other", "blocks")
    )


def _join_tree(group: pa.Table, words: int, percent: int) -> pa.Table:
    """Verified links among the documents of each neighbourhood in the group, by a tree for each."""
    group = group.combine_chunks().sort_by([("family", "ascending"), ("size", "ascending"), ("content", "ascending")])
    sets = []
    for chunk in group.column("text").chunks:
        for _, data, offsets in text_groups(chunk):
            sets += shingle_sets(data, offsets, words)
    content, family = (group.column(name).to_numpy() for name in ("content", "family"))
    edges = np.flatnonzero(np.diff(family, prepend=family[0] - 1, append=family[-1] - 1))
    root = np.concatenate(
        [begin + linked_roots(sets[begin:end], percent) for begin, end in zip(edges[:-1], edges[1:], strict=True)]
    )
    linked = root != np.arange(len(root))
    return pa.table({"a": pa.array(content[linked]), "b": pa.array(content[root[linked]])})


def similar_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = WORDS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when the Jaccard similarity of their shingle sets is 0.75
    or more; ``component_id`` is the smallest id reachable by links. Texts
    without words, and null texts, link with nothing. Equal sets are compared
    once. Repeated rows each get the same answer; other columns are ignored;
    an empty table gives no rows. Shingles are compared as 64-bit hashes.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    outlines = materialize(
        texts.mapInArrow(
            lambda batches: _outlines(batches, words), "doc_id long, n_shingles long, content long, counts binary, common binary",

        )
    )
    frequent = (
        outlines.where("common is not null")
        .select("common")
        .mapInArrow(_unpack_common, "shingle long, times long")
        .groupBy("shingle")
        .agg(F.sum("times").alias("times"))
        .orderBy(F.desc("times"), "shingle")
        .limit(COMMON_SHINGLES)
        .toPandas()
    )
    common = frequent["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    known = spark.sparkContext.broadcast((common[order], frequent["times"].to_numpy(np.int64)[order]))

    shingles = outlines.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = math.ceil(shingles * (100 - PERCENT) / 100 / POSTINGS_PER_BUCKET) + 8
    sharers = materialize(
        texts.select("text")
        .mapInArrow(lambda batches: _postings(batches, words, PERCENT, buckets, known), "bucket int, postings binary")
        .groupBy("bucket")
        .applyInArrow(_sharers, "sharers long, content long")
        .distinct()
    )
    contents = outlines.where("n_shingles > 0").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size")
    )
    counted = (
        outlines.join(sharers.select("content").distinct(), "content", "left_semi")
        .groupBy("content")
        .agg(F.first("n_shingles").alias("size"), F.first("counts").alias("counts"))
    )
    parts = math.ceil(sharers.count() / COUNTED_ROWS) + 1
    neighbours = materialize(
        _in_blocks(sharers, "sharers", COUNTED_ROWS)
        .join(counted, "content")
        .groupBy(F.pmod("comparison", F.lit(parts)).alias("part"))
        .applyInArrow(_link_by_counts, "a long, b long")
        .distinct()
    )
    families = materialize(
        connected_components(neighbours).select(F.col("node").alias("content"), F.col("component").alias("family"))
    )
    trees = math.ceil(families.count() / TREE_ROWS) + 1
    # Small neighbourhoods share a task group; a large one has a group for each pair of its blocks.
    tree = F.when(F.col("crossed"), F.col("comparison")).otherwise(F.pmod("comparison", F.lit(trees)))
    members = _in_blocks(families, "family", TREE_ROWS).join(contents, "content")
    links = materialize(
        members.select("doc_id", "content", "family", "size", tree.alias("tree"))
        .join(texts, "doc_id")
        .groupBy("tree")
        .applyInArrow(lambda group: _join_tree(group, words, PERCENT), "a long, b long")
    )
    joined = connected_components(links).select(F.col("node").alias("content"), "component")
    reached = contents.join(joined, "content", "left").withColumn("component", F.coalesce("component", "content"))
    least = reached.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answers = reached.join(least, "component").select("content", "component_id")
    shown = outlines.join(answers, "content", "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return shown.select("doc_id", "n_shingles", own.alias("component_id"))


def drop_similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, with only the smallest id of each group of similar ones.

    Ids are expected to be unique: a row goes when its id is that of a dropped document.
    """
    found = similar_documents(documents, id_column, text_column)
    gone = found.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id"))
    return documents.join(gone, documents[id_column] == gone["dropped_id"], "left_anti")
