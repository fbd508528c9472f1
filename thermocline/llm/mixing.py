"""Mix sources to target weights, by blocks of words drawn through pseudorandom permutations.

The words of a source, laid end to end, are cut into blocks of fixed length.
Each output shard draws how many blocks it takes from every source, by a
multinomial draw over what the shards before it have left of the targets. The
slots drawn from a source are numbered and mapped to blocks by a permutation that
is computed, not stored: a source passes over its blocks once, in scattered
order, before any repeats.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.running import with_running_total
from thermocline.sources.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
BLOCK_WORDS = 128
#: Sources of few words have shorter blocks, so that they come as near to their targets.
LEAST_BLOCKS = 64
SHARDS = 16
SLOTS_PER_SHARD = 1 << 17


def targets(sizes: list[int], weights: list[float], max_passes: int = MAX_PASSES) -> list[float]:
    """Share the sum of ``sizes`` by weight; no source gets over ``max_passes`` times its size.

    What a capped source cannot take is shared among the others by weight,
    again and again until none is above its cap.
    """
    result, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > max_passes * sizes[i]}
        for i in full or open_:
            result[i] = float(max_passes * sizes[i]) if full else unit * weights[i]
        left -= sum(result[i] for i in full)
        open_ = open_ - full if full else set()
    return result


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0..size-1 sends each index (a Feistel network with cycle walking)."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 2**63, 8, dtype=np.uint64) | np.uint64(1)

    def once(values: np.ndarray) -> np.ndarray:
        left, right = values >> np.uint64(half), values & mask
        for add, multiply in keys.reshape(4, 2):
            mixed = (right + add) * multiply
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << np.uint64(half)) | right

    out = once(index.astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def _source_seed(source_no: int, seed: int) -> int:
    return int.from_bytes(hashlib.sha256(f"{seed}:{source_no}".encode()).digest()[:7], "little")


def draw_counts(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """How many slots each shard (row) takes from each source (column); all shards together take ``slots``."""
    left, rng = np.array(slots, np.int64), np.random.default_rng(seed)
    drawn = np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards):
        size = round(left.sum() / (shards - shard))
        drawn[shard] = left
        if 0 < size < left.sum():
            drawn[shard] = np.minimum(rng.multinomial(size, left / left.sum()), left)
        left -= drawn[shard]
    return drawn


def _slots(drawn_rows: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    """Every slot of the mix: its shard, and the pass over its source and the block that it takes."""
    for rows in drawn_rows:
        for row in rows.itertuples():
            slots = np.arange(row.first_slot, row.first_slot + row.drawn)
            passes, block = slots // row.blocks, np.empty(len(slots), np.int64)
            for number in np.unique(passes):
                at = passes == number
                key = _source_seed(row.source_no, seed) + int(number)
                block[at] = permuted(slots[at] % row.blocks, row.blocks, key)
            yield pd.DataFrame(
                {"source_no": row.source_no, "shard": row.shard, "slot": slots, "pass": passes, "block": block}
            )


def mix_plan(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and targets, and the pieces of them that the mix takes.

    The first table has ``doc_id``, ``size`` (words), ``source_no``, ``first``
    (where its words begin within the source), ``source_size`` and ``target``.
    The second has ``shard``, ``slot`` (numbered by source), ``pass``,
    ``source_no``, ``first`` (of the document), ``begin`` and ``words``.

    Sources in code-point order, null last, get ``weights`` in turn. A null
    text has no words and is never taken; texts of any length are read whole.
    One row per source and shard goes through the driver. Reruns agree;
    repeated rows are separate documents.
    """
    spark = documents.sparkSession
    sized = materialize(
        documents.select(
            F.col(id_column).alias("doc_id"),
            F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    goals = targets([row["size"] for row in found], [weights[i % len(weights)] for i in range(len(found))])
    rows = []
    for number, (row, goal) in enumerate(zip(found, goals, strict=True)):
        length = max(1, min(block_words, row["size"] // LEAST_BLOCKS))
        blocks = math.ceil(row["size"] / length)
        draws = min(MAX_PASSES * blocks, round(goal * blocks / row["size"])) if blocks else 0
        rows.append((number, row["source"], row["size"], goal, length, blocks, draws))
    sources = spark.createDataFrame(
        rows, "source_no int, mixed_source string, source_size long, target double, length long, blocks long, draws long"
    )

    same_source = F.col("source").eqNullSafe(F.col("mixed_source"))
    known = sized.join(sources, same_source).select("doc_id", "size", "source_no", "source_size", "target", "length")
    laid = materialize(with_running_total(known, "source_no", "doc_id", "size", "first"))

    shards = max(SHARDS, math.ceil(sum(row[-1] for row in rows) / SLOTS_PER_SHARD))
    counts = draw_counts([row[-1] for row in rows], shards, seed)
    firsts = np.cumsum(counts, axis=0) - counts
    shard, source = np.nonzero(counts)
    numbers = {
        "source_no": source, "blocks": np.array([row[-2] for row in rows], np.int64)[source], "shard": shard,
        "first_slot": firsts[shard, source], "drawn": counts[shard, source],
    }
    drawn = spark.createDataFrame(pd.DataFrame(numbers), "source_no int, blocks long, shard int, first_slot long, drawn long")
    slots = drawn.repartition("source_no", "shard").mapInPandas(
        lambda batches: _slots(batches, seed), "source_no int, shard int, slot long, pass int, block long"
    )
    last = F.floor((F.col("first") + F.col("size") - 1) / F.col("length"))
    pieces = (
        laid.where("size > 0")
        .select(
            "source_no",
            "first",
            "size",
            "length",
            F.explode(F.sequence(F.floor(F.col("first") / F.col("length")), last)).alias("block"),
        )
        .withColumn("begin", F.greatest(F.lit(0), F.col("block") * F.col("length") - F.col("first")))
        .withColumn("end", F.least("size", (F.col("block") + 1) * F.col("length") - F.col("first")))
        .select("source_no", "block", "first", "begin", (F.col("end") - F.col("begin")).alias("words"))
    )
    # The slots come from a handful of source rows, so their size would be misjudged and they would be broadcast.
    taken = slots.hint("merge").join(pieces, ["source_no", "block"]).drop("block")
    return laid, taken


def _split_once(text_column: str, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to the text's words, each with the white space after it.

    The words are one element of an array. Inside ``use`` they would otherwise be split off again for every piece.
    """
    words = F.split(F.ltrim(F.col(text_column), F.lit(" \t\n\v\f\r")), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.get(F.transform(F.array(words), use), F.lit(0))


def _cut(words: Column, pieces: Column) -> Column:
    """The texts of some pieces (``begin`` and number of ``words``)."""
    return F.transform(pieces, lambda x: F.array_join(F.slice(words, (x["begin"] + 1).cast("int"), x["words"].cast("int")), ""))


def mixed_shards(
    documents: DataFrame, laid: DataFrame, taken: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The mix by output shard: ``shard``, ``doc_id`` and the ``text`` that the shard takes from the document.

    ``laid`` and ``taken`` are the plan for these documents, whose ids must be unique.
    """
    by_shard = taken.groupBy("source_no", "first", "shard").agg(F.array_sort(F.collect_list(F.struct("pass", "begin", "words"))).alias("pieces"))
    wanted = (
        by_shard.groupBy("source_no", "first")
        .agg(F.collect_list(F.struct("shard", "pieces")).alias("shards"))
        .join(laid.where("size > 0").select("source_no", "first", "doc_id"), ["source_no", "first"])
        .select(F.col("doc_id").alias("mixed_id"), "shards")
    )
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    joined = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("mixed_id")))

    def deal(words: Column) -> Column:
        return F.transform("shards", lambda x: F.struct(x["shard"].alias("shard"), F.array_join(_cut(words, x["pieces"]), " ").alias("text")))

    return joined.select("doc_id", F.inline(_split_once("text", deal))).select("shard", "doc_id", "text")


def mix_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The mixed documents, with the columns of the input.

    A document comes out once for each pass that takes some of it, with the
    words of the taken blocks in their order; it is left out if none is. Ids
    are expected to be unique. A column ``n_chars`` follows the new text.
    """
    laid, taken = mix_plan(documents, id_column, text_column, **options)
    copies = (
        taken.groupBy("source_no", "first", "pass")
        .agg(F.sum("words").alias("words"), F.array_sort(F.collect_list(F.struct("begin", "words"))).alias("pieces"))
        .join(laid.where("size > 0").select("source_no", "first", "doc_id", "size"), ["source_no", "first"])
        .select(
            F.col("doc_id").alias("_mixed_id"),
            F.when(F.col("words") < F.col("size"), F.col("pieces")).alias("_pieces"),
        )
    )
    cut = _split_once(text_column, lambda words: F.array_join(_cut(words, F.col("_pieces")), ""))
    joined = documents.join(copies, documents[id_column].eqNullSafe(copies["_mixed_id"]))
    mixed = joined.withColumn(text_column, F.when(F.col("_pieces").isNull(), F.col(text_column)).otherwise(cut))
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.char_length(text_column).cast(documents.schema["n_chars"].dataType))
    return mixed.select(*documents.columns)
