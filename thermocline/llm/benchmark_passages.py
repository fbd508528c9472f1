"""Finds passages of test questions and answers inside training documents.

A passage is a window of consecutive words of a benchmark item. All windows go
into one Aho-Corasick automaton, and every document is read through it once, in
lower case and with one space between words. What is found is reported with its
place in the original text, so that it can be cut out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.sources.session import materialize

#: Letters, digits and everything beyond ASCII; A-Z are lower-cased first.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
#: One automaton takes about 2.5 kB for each window. More windows are searched in several passes of about this many.
WINDOWS_AT_ONCE = 100_000
#: Texts run through the automaton in slices of this many bytes; its state carries over.
SLICE_BYTES = 1 << 20

_SPACE = ord(" ")
_FOLDED = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else _SPACE for b in range(256)
)
FOUND = (
    "n_words long, passages array<struct<first_word: long, last_word: long, begin: long, end: long, item: string>>"
)


def item_windows(items: DataFrame, id_column: str = "item_id", text_column: str = "text", words: int = WINDOW_WORDS) -> DataFrame:
    """The distinct ``window`` texts of each ``item`` (its id as a string).

    An item of fewer words is one window; one without words or text has none.
    """
    folded = F.translate(text_column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = items.select(F.col(id_column).cast("string").alias("item"), F.regexp_extract_all(folded, F.lit(WORD), F.lit(0)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - words + 1))
    return (
        split.where(F.size("words") > 0)
        .select("item", F.explode(F.transform(starts, lambda at: F.array_join(F.slice("words", at, words), " "))).alias("window"))
        .distinct()
    )


def window_automaton(windows: list[tuple[str | None, str]]) -> ahocorasick.Automaton:
    """An automaton over the bytes of (item, window) pairs, each window with a space before and after it."""
    automaton = ahocorasick.Automaton()
    for item, window in windows:
        key = f" {window} ".encode().decode("latin-1")
        automaton.add_word(key, (window.count(" ") + 1, [*automaton.get(key, (0, []))[1], item]))
    automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, list[tuple[int, int, int, int, str | None]]]:
    """The number of words and the passages of one text.

    Overlapping and adjoining windows of one item make one passage: its first
    and last word (from 0) and its code points in the text, end exclusive.
    """
    raw = (text or "").encode()
    folded = np.frombuffer(b" " + raw.translate(_FOLDED) + b" ", np.uint8)
    gap = folded == _SPACE
    kept = ~gap
    kept[1:] |= ~gap[:-1]
    kept[0] = True
    normal = folded[kept]
    n_words = int(np.count_nonzero(normal == _SPACE)) - 1
    matches, search = [], None
    if len(automaton):
        search = automaton.iter("")
        for at in range(0, len(normal), SLICE_BYTES):
            search.set(normal[at : at + SLICE_BYTES].tobytes().decode("latin-1"))
            matches.extend(search)
    if not matches:
        return n_words, []
    spaces = np.flatnonzero(normal == _SPACE)
    ends = np.searchsorted(spaces, [end for end, _ in matches]).tolist()
    passages, open_ = [], {}
    for last, (_, (words, items)) in zip(ends, matches, strict=True):
        for item in items:
            run = open_.get(item)
            if run is None or last - words > run[1] + 1:
                open_[item] = run = [last - words, last - 1, item]
                passages.append(run)
            run[0], run[1] = min(run[0], last - words), last - 1
    # Folding keeps every byte in its place, one after the added space.
    at = np.flatnonzero(kept)[spaces]
    starts = np.flatnonzero(~gap[1:] & gap[:-1])
    points = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    return n_words, [
        (first, last, int(points[starts[first]]), int(points[at[last + 1] - 1]), item) for first, last, item in passages
    ]


def _scanner(automaton):
    @F.pandas_udf(FOUND)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([scan(automaton.value, text) for text in texts], columns=["n_words", "passages"])

    return scanned


def find_passages(
    documents: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    words: int = WINDOW_WORDS,
    windows_at_once: int = WINDOWS_AT_ONCE,
) -> DataFrame:
    """The documents plus ``n_words`` and ``passages``, one for each stretch that an item shares.

    ``items`` has ``item_id`` and ``text``; rows that repeat an id count as one
    item. A null or empty text has no words. Texts of any length are read
    whole. Repeated rows get equal results, columns of those two names are
    replaced, and an empty table of either kind is no error.
    """
    windows = materialize(item_windows(items, words=words))
    passes = max(1, math.ceil(windows.count() / windows_at_once))
    found = documents.drop("n_words", "passages")
    for number in range(passes):
        # An item's windows stay together, so that they make the same passages in any number of passes.
        part = windows.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).collect()
        automaton = documents.sparkSession.sparkContext.broadcast(window_automaton([tuple(row) for row in part]))
        if number:
            # Otherwise Spark would run all passes in one worker, with every automaton in its memory.
            found = materialize(found)
        scanned = found.withColumn("_found", _scanner(automaton)(F.col(text_column)))
        passages = F.col("_found.passages") if number == 0 else F.concat("passages", "_found.passages")
        found = scanned.withColumns({"n_words": F.col("_found.n_words"), "passages": passages}).drop("_found")
    return found


def words_in_passages(passages: Column) -> Column:
    """How many words lie in any of the passages."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-1).cast("long").alias("last"))

    def add(seen: Column, passage: Column) -> Column:
        new = passage["last_word"] - F.greatest(passage["first_word"] - 1, seen["last"])
        return F.struct(
            (seen["words"] + F.greatest(new, F.lit(0))).alias("words"),
            F.greatest(seen["last"], passage["last_word"]).alias("last"),
        )

    return F.aggregate(F.array_sort(passages), start, add, lambda seen: seen["words"])


def cut_passages(text: Column, passages: Column) -> Column:
    """The text without its passages."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))

    def add(done: Column, passage: Column) -> Column:
        between = F.substring(text, (done["end"] + 1).cast("int"), F.greatest(passage["begin"] - done["end"], F.lit(0)).cast("int"))
        return F.struct(F.concat(done["text"], between).alias("text"), F.greatest(done["end"], passage["end"]).alias("end"))

    return F.aggregate(
        F.array_sort(passages), start, add,
        lambda done: F.concat(done["text"], F.substring(text, (done["end"] + 1).cast("int"), F.char_length(text))),
    )
