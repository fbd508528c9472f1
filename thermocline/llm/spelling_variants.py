"""Groups spelling variants: words that differ by one letter, each led to its most frequent form.

All words form one trie, and read backwards another. A word without one of its
letters is a pair of nodes, one from each trie: what comes before the gap and
what follows it. Two words that share such a pair differ by a replaced letter;
one that equals another's pair put together lacks that letter. The pairs are
integers and stand for exactly one text, so every neighbour is found and no
other. At most one word for each letter of the alphabet shares a pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from thermocline.sources.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
#: A word's form is at least this many times as frequent.
RATIO = 10
#: Distinct words that a task counts before it hands them on.
WORDS_HELD = 500_000
#: Nodes of up to this many bytes are numbered by their bytes. Words that share them are numbered by one task.
HEAD_BYTES = 7

_LOWER = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b for b in range(256))


def _count(batches: Iterator[pa.RecordBatch], run: re.Pattern) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())}
        )

    for batch in batches:
        for text in batch.column(0):
            counts.update(run.findall((text.as_py() or "").encode().translate(_LOWER).decode()))
            if len(counts) > WORDS_HELD:
                yield counted()
                counts.clear()
    yield counted()


def count_words(
    documents: DataFrame, text_column: str = "text", letters: str = LETTERS, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Each ``word`` (a whole run of letters, A-Z lower-cased) of enough letters, and how often it occurs (``n``)."""
    run = re.compile(f"[{letters}]{{{min_letters},}}")
    counted = documents.select(text_column).mapInArrow(lambda batches: _count(batches, run), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def trie_nodes(words: Iterator[str], first: int) -> Iterator[list[int]]:
    """For each of the sorted words the numbers of its trie nodes, from the root to the whole word.

    A node of few bytes is numbered by them; any other gets the next number from ``first`` on.
    """
    before, nodes = "", [0]
    for word in words:
        depth = 0
        for a, b in zip(before, word):
            if a != b:
                break
            depth += 1
        nodes = nodes[: depth + 1]
        head = word[:depth].encode() if depth <= HEAD_BYTES else b"-" * (HEAD_BYTES + 1)
        for letter in word[depth:]:
            if len(head) <= HEAD_BYTES:
                head += letter.encode()
            if len(head) <= HEAD_BYTES:
                nodes.append(int.from_bytes(head))
            else:
                nodes.append(first)
                first += 1
        before = word
        yield nodes


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie nodes of words that come sorted, with all that share a head in one partition."""
    sizes: list[pa.Array] = []

    def words() -> Iterator[str]:
        for batch in batches:
            sizes.append(batch.column("id"))
            yield from batch.column("spelt").to_pylist()

    held: list[list[int]] = []
    # Numbers by bytes stay below 2 ** 56.
    for nodes in trie_nodes(words(), (1 << 62) + (TaskContext.get().partitionId() << 40)):
        held.append(nodes)
        if len(held) == len(sizes[0]):
            yield pa.RecordBatch.from_arrays([sizes.pop(), pa.array(held, pa.list_(pa.int64()))], ["id", "nodes"])
            held = []


def _numbered(words: DataFrame, spelt) -> DataFrame:
    head = F.substring(F.col("spelt").cast("binary"), 1, HEAD_BYTES)
    return (
        words.select("id", spelt.alias("spelt"))
        .repartition(head)
        .sortWithinPartitions("spelt")
        .mapInArrow(_number, "id long, nodes array<long>")
    )


def _last_of_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each letter of a word differs from the next one."""
    for batch in batches:
        ends = [[a != b for a, b in zip(word, word[1:] + " ")] for word in batch.column("word").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends, pa.list_(pa.bool_()))], [*batch.schema.names, "ends"])


def near_words(words: DataFrame) -> DataFrame:
    """For each word ``id`` with neighbours: how many (``n_near``), and the first by count (``best``: n, -id).

    ``words`` has ``id``, ``word`` and ``n``, with ids and words distinct.
    """
    before = _numbered(words, F.col("word")).withColumnRenamed("nodes", "before")
    after = _numbered(words, F.reverse("word")).select("id", F.reverse("nodes").alias("after"))
    spelt = words.select("id", "word", "n").mapInArrow(_last_of_run, "id long, word string, n long, ends array<boolean>")
    nodes = materialize(spelt.drop("word").join(before, "id").join(after, "id"))

    # A letter taken from a run of equal ones leaves the same text, so only the last counts as missing.
    letters = F.size("ends")
    gaps = F.arrays_zip(
        F.slice("before", 1, letters).alias("before"), F.slice("after", 2, letters).alias("after"),
        F.transform("ends", lambda last: last.cast("int")).alias("role"),
    )
    wholes = F.arrays_zip("before", "after", F.transform("before", lambda _: F.lit(2)).alias("role"))
    pairs = nodes.select("id", "n", F.inline(F.concat(gaps, wholes)))
    shared = pairs.withColumn("sharing", F.count(F.lit(1)).over(W.partitionBy("before", "after"))).where("sharing > 1")
    groups = shared.groupBy("before", "after").agg(
        F.collect_list(F.struct("n", (-F.col("id")).alias("order"), "role")).alias("members")
    )

    def near(one):
        # Two gaps are a replaced letter, a whole word and another's gap a missing one.
        return F.filter(
            "members",
            lambda other: ((one["role"] < 2) & (other["role"] < 2) & (one["order"] != other["order"]))
            | (one["role"] + other["role"] == 3),
        )

    found = groups.select(F.inline(F.transform("members", lambda one: F.struct((-one["order"]).alias("id"), near(one).alias("near")))))
    return (
        found.where(F.size("near") > 0)
        .groupBy("id")
        .agg(F.sum(F.size("near")).alias("n_near"), F.max(F.array_max("near")).alias("best"))
        .select("id", "n_near", F.struct("best.n", "best.order").alias("best"))
    )


def variant_forms(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has distinct words and their counts ``n``. Near words differ by
    one inserted, deleted or replaced code point. The form is the most frequent
    near word (of equal ones the first in code-point order), or null unless it
    is ``ratio`` times as frequent; the root is the form's form, and so on, or
    the word itself. An empty table gives no rows.
    """
    # Ids follow the order of the words, so they decide ties.
    ranked = materialize(words.select("word", "n").orderBy("word").withColumn("id", F.monotonically_increasing_id()))
    near = near_words(ranked)
    known = materialize(
        ranked.join(near, "id", "left").withColumn("to", F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.order")))
    )
    links = known.where("to is not null").select("id", F.col("to").alias("root"))
    # Every form is `ratio` times as frequent, so a chain is short, and each pass doubles the part that is followed.
    while True:
        onward = links.select(F.col("id").alias("root"), F.col("root").alias("onward"))
        links = materialize(links.join(onward, "root", "left").select("id", F.coalesce("onward", "root").alias("root"), "onward"))
        if links.where("onward is not null").isEmpty():
            break
        links = links.drop("onward")
    forms = known.select(F.col("id").alias("to"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    roots = links.join(known.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return (
        known.join(forms, "to", "left")
        .join(roots, "id", "left")
        .select(
            "word", "form", F.coalesce("root_word", "word").alias("root"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
        )
    )
