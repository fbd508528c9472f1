"""Mines phrases whose words occur together far more often than each part would by chance.

The corpus is parsed into chunks that its content alone marks off: punctuation
ends a chunk, and in long stretches without any so do certain words. Repeated
passages thus give repeated chunks, and phrases are counted inside each distinct
chunk once, times its frequency. Where a word ends a chunk, the chunk goes on for
as many words as a phrase can reach beyond it; phrases that begin in that overlap
belong to the next chunk.

Phrases are counted only where all their word pairs and triples are frequent.
These are counted by hash first, which can let through a rare phrase but never
lose a frequent one; what is let through is counted by its text. For that, each
word gives one row at most, the longest such phrase that begins there; once equal
ones are added up, each counts for the shorter phrases that it begins with.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from thermocline.llm.hashed_words import mix, text_groups, word_hashes
from thermocline.plans.common import store
from thermocline.sources.session import materialize

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
#: Pieces of more words are cut where one of them has a checksum divisible by this.
LONG_PIECE = 32
#: Distinct chunks that a task holds before it hands them on. Spark adds up what it gets twice.
CHUNKS_HELD = 50_000
#: Phrases that a task hands on at once.
PHRASES_HELD = 100_000
#: Bits of the filter for frequent word pairs and triples. A fuller filter costs time, not results.
FILTER_BITS = 27

_FOLDED = bytes(
    ord("\n") if chr(b) in ".,;:!?\n\v\f\r" else ord(" ") if b == ord("\t") else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def chunks(text: str, overlap: int = MAX_WORDS - 1) -> Iterator[tuple[bytes, int]]:
    """The text's chunks, A-Z lower-cased, with one space between words, and how many of the last words overlap."""
    for piece in text.encode().translate(_FOLDED).split(b"\n"):
        words = piece.split()
        start = 0
        if len(words) > LONG_PIECE:
            for at, word in enumerate(words[:-1], 1):
                if zlib.crc32(word) % LONG_PIECE == 0:
                    over = words[at : at + overlap]
                    yield b" ".join(words[start:at] + over), len(over)
                    start = at
        if words:
            yield b" ".join(words[start:]), 0


def _parse(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[pa.RecordBatch]:
    found: Counter[tuple[str, tuple[bytes, int]]] = Counter()

    def counted() -> pa.RecordBatch:
        texts = pa.array([chunk for _, (chunk, _) in found], pa.large_binary()).cast(pa.large_string())
        columns = {
            "lang": pa.array([lang for lang, _ in found], pa.string()),
            "chunk": texts.cast(pa.string()),
            "over": pa.array([over for _, (_, over) in found], pa.int32()),
            "times": pa.array(list(found.values()), pa.int64()),
        }
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text"), strict=True):
            lang = lang.as_py()
            found.update((lang, chunk) for chunk in chunks(text.as_py() or "", overlap))
            if len(found) > CHUNKS_HELD:
                yield counted()
                found.clear()
    yield counted()


def parse(documents: DataFrame, lang_column: str = "lang", text_column: str = "text", max_words: int = MAX_WORDS) -> DataFrame:
    """The dictionary: each distinct ``chunk`` of a ``lang`` (null: und), its overlap ``over`` and frequency ``times``."""
    texts = documents.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    parsed = texts.mapInArrow(lambda batches: _parse(batches, max_words - 1), "lang string, chunk string, over int, times long")
    return parsed.groupBy("lang", "chunk", "over").agg(F.sum("times").alias("times"))


def _hashed(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Groups of chunks: first row, bytes, offsets, first words, each word's row, and hashes of it with the next one and two."""
    langs = batch.column("lang").dictionary_encode()
    by_lang = np.array([zlib.crc32(lang.encode()) for lang in langs.dictionary.to_pylist()], np.uint64)
    codes = langs.indices.to_numpy()
    for row, data, offsets in text_groups(batch.column("chunk")):
        words, first = word_hashes(data, offsets)
        rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
        later = np.concatenate([words, np.zeros(2, np.uint64)])
        pairs = mix(words * _FACTORS[0] + mix(later[1:-1]) * _FACTORS[1] + by_lang[codes[row + rows]] * _FACTORS[2])
        yield row, data, offsets, first, rows, [pairs, mix(pairs * _FACTORS[0] + later[2:] * _FACTORS[2])]


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs and triples of words that begin before their chunk's overlap."""
    for batch in batches:
        times, over = batch.column("times").to_numpy(), batch.column("over").to_numpy()
        for row, _, _, first, rows, hashes in _hashed(batch):
            for words, found in enumerate(hashes, 2):
                ends = first[1:] - np.maximum(over[row : row + len(first) - 1], words - 1)
                begins = np.arange(len(rows)) < ends[rows]
                yield pa.RecordBatch.from_pydict({"hash": found[begins].view(np.int64), "times": times[row + rows[begins]]})


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts from each start to its end in UTF-8 bytes."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    found = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(found)).cast(pa.string())


def _count_phrases(batches: Iterator[pa.RecordBatch], frequent, bits: int, max_words: int) -> Iterator[pa.RecordBatch]:
    """The longest phrase that begins at each word and whose pairs and triples are all frequent, from two words on."""
    for batch in batches:
        over = batch.column("over").to_numpy()
        for row, data, offsets, first, rows, hashes in _hashed(batch):
            slots = np.stack(hashes) & np.uint64((1 << bits) - 1)
            pairs, triples = (frequent.value[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0
            spaces = np.flatnonzero(data == ord(" "))
            starts, ends = np.sort(np.append(spaces + 1, offsets[:-1])), np.sort(np.append(spaces, offsets[1:]))
            last, own = first[1:][rows], (first[1:] - over[row : row + len(first) - 1])[rows]
            begins = np.flatnonzero(np.arange(len(rows)) < own)
            size = np.ones(len(rows), np.int64)
            for words in range(2, max_words + 1):
                begins = begins[begins + words <= last[begins]]
                begins = begins[pairs[begins] if words == 2 else triples[begins + words - 3]]
                size[begins] = words
            found = np.flatnonzero(size > 1)
            for at in range(0, len(found), PHRASES_HELD):
                begins = found[at : at + PHRASES_HELD]
                chunk = batch.select(["lang", "times"]).take(pa.array(row + rows[begins]))
                phrases = _slices(data, starts[begins], ends[begins + size[begins] - 1])
                yield pa.RecordBatch.from_pydict({"lang": chunk["lang"], "phrase": phrases, "times": chunk["times"]})


def frequent_phrases(dictionary: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, bits: int = FILTER_BITS) -> DataFrame:
    """``lang``, ``phrase`` and count ``f`` of all phrases of two to ``max_words`` words that occur ``min_count`` times."""
    spark = dictionary.sparkSession
    hashes = dictionary.mapInArrow(_count_hashes, "hash long, times long").groupBy("hash").agg(F.sum("times").alias("times"))
    slot = F.col("hash").bitwiseAND((1 << bits) - 1)
    filled = (
        hashes.where(F.col("times") >= min_count)
        .groupBy(F.shiftright(slot, 6).alias("part"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))).alias("bits"))
        .toPandas()
    )
    frequent = np.zeros(1 << (bits - 6), np.uint64)
    frequent[filled["part"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    shared = spark.sparkContext.broadcast(frequent)
    longest = (
        dictionary.mapInArrow(lambda batches: _count_phrases(batches, shared, bits, max_words), "lang string, phrase string, times long")
        .groupBy("lang", "phrase")
        .agg(F.sum("times").alias("times"))
    )
    words = F.split("phrase", " ")
    begun = F.transform(F.sequence(F.lit(2), F.size(words)), lambda count: _part(words, F.lit(1), count))
    counted = longest.select("lang", F.explode(begun).alias("phrase"), "times")
    return counted.groupBy("lang", "phrase").agg(F.sum("times").alias("f")).where(F.col("f") >= min_count)


def _part(words, first, count) -> F.Column:
    return F.array_join(F.slice(words, first, count), " ")


def uncovered(phrases: DataFrame, percent: int = 100) -> DataFrame:
    """The phrases without those that lie in a longer one with at least ``percent`` of their count."""
    words = F.split("phrase", " ")
    size = F.size(words)
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda first: _part(words, first, length)),
        )
    )
    longer = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("f").alias("longer"))
    most = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(most, ["lang", "phrase"], "left")
    return kept.where(f"longer is null or 100 * longer < {percent} * f").drop("longer")


def mine_collocations(
    documents: DataFrame,
    lang_column: str = "lang",
    text_column: str = "text",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP,
) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase that occurs ``a`` times is cut in two where its parts' counts
    ``l`` and ``r`` explain it best; the score is 1000 * a * n / (l * r),
    rounded down, with ``n`` words in the language. Phrases do not cross
    punctuation or lines. A phrase that only occurs inside a longer one is left
    out. Null and empty texts have no words, a null language is ``und``, and
    repeated rows count each time. An empty table gives no rows.
    """
    # As a compressed table, the dictionary takes a fraction of a checkpoint's room.
    dictionary = store(parse(documents, lang_column, text_column, max_words), documents.sparkSession, "phrase_chunks")
    own = F.slice(F.split("chunk", " "), F.lit(1), F.size(F.split("chunk", " ")) - F.col("over"))
    words = materialize(
        dictionary.select("lang", "times", F.explode(own).alias("phrase")).groupBy("lang", "phrase").agg(F.sum("times").alias("f"))
    )
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    phrases = materialize(frequent_phrases(dictionary, min_count, max_words))

    split = F.split("phrase", " ")
    cuts = uncovered(phrases).select(
        "lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size(split) - 1)).alias("k")
    )
    parts = cuts.withColumns({"left": _part(split, F.lit(1), F.col("k")), "right": _part(split, F.col("k") + 1, F.size(split))})
    counts = words.where(F.col("f") >= min_count).unionByName(phrases)
    whole = "decimal(19,0)"
    scored = (
        parts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .join(totals, "lang")
        .withColumn("score", F.expr(f"1000BD * cast(a as {whole}) * cast(n as {whole}) div (cast(l as {whole}) * cast(r as {whole}))"))
    )
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    ranked = best.select("lang", "phrase", "cut.*").withColumn(
        "rank", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    )
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
