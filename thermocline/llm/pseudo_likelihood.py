"""Scores texts by how well every word fits its neighbours on both sides.

A small window network reads the words before and after a masked one and gives
a probability to each word class; the log probabilities of a text's words, each
masked in turn, add up to its pseudo-likelihood. The most frequent words are
classes of their own; any other word's probability is that of its class times
the word's share of the class, from a table of all words of the corpus.
Vocabulary counts and training cover every word of every document: each task
improves the shared weights on its own part of the corpus, and the results are
averaged by how much each has seen. The weights thus depend a little on how the
corpus is split into tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm.hashed_words import text_groups, word_hashes
from thermocline.sources.session import materialize

#: Classes 0 to WORDS - 1 are the most frequent words; the others share hash classes.
WORDS, SHARED = 224, 32
CLASSES = WORDS + SHARED
#: Words that make up more than one in this many are looked up in memory, all others by a join.
COMMON = 1 << 20
REACH = 2
EMBEDDED, HIDDEN = 16, 32
#: Every word is masked for training in one of the rounds.
ROUNDS = 2
STEP_ROWS = 512
SCORE_ROWS = 512
#: The exponential of a logit of this size, of either sign, is a normal 32-bit number.
SAFE_LOGIT = 60

_SHAPES = {
    "embedding": (CLASSES + 1, EMBEDDED),
    "inner": (2 * REACH * EMBEDDED, HIDDEN),
    "inner_bias": (HIDDEN,),
    "outer": (HIDDEN, CLASSES),
    "outer_bias": (CLASSES,),
}


@dataclass(frozen=True)
class WindowModel:
    """Frequent words as sorted hashes with their classes, and the network's weights.

    ``common`` are sorted hashes of words that occur ``times``; ``totals`` counts
    the words of each shared class, and one more for all that were never seen.
    """

    hashes: np.ndarray
    classes: np.ndarray
    weights: dict[str, np.ndarray]
    common: np.ndarray
    times: np.ndarray
    totals: np.ndarray

    def tokens(self, words: np.ndarray) -> np.ndarray:
        """The class of each word hash."""
        shared = (WORDS + words % np.uint64(SHARED)).astype(np.int32)
        if len(self.hashes) == 0:
            return shared
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.classes[at], shared).astype(np.int32)

    def shares(self, words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log share of each word in its class, and which words still lack the log of their count."""
        result, rare = np.zeros(len(words)), np.zeros(len(words), bool)
        shared = np.flatnonzero(tokens >= WORDS)
        result[shared] = -np.log(self.totals)[tokens[shared] - WORDS]
        if len(self.common) == 0:
            rare[shared] = True
            return result, rare
        at = np.minimum(np.searchsorted(self.common, words[shared]), len(self.common) - 1)
        found = self.common[at] == words[shared]
        result[shared[found]] += np.log(self.times)[at[found]]
        rare[shared[~found]] = True
        return result, rare


@dataclass(frozen=True)
class CorpusModel:
    """The window model, and how often each ``word`` (a hash) of the corpus occurs (``times``)."""

    window: WindowModel
    counts: DataFrame


def initial_weights(seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {
        name: (rng.standard_normal(shape) / np.sqrt(shape[0]) if len(shape) == 2 else np.zeros(shape)).astype(np.float32)
        for name, shape in _SHAPES.items()
    }


def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in _SHAPES])


def unflat(values: np.ndarray) -> dict[str, np.ndarray]:
    cuts = np.cumsum([int(np.prod(shape)) for shape in _SHAPES.values()])[:-1]
    parts = np.split(values.astype(np.float32), cuts)
    return {name: part.reshape(shape) for (name, shape), part in zip(_SHAPES.items(), parts, strict=True)}


def windows(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' tokens with blank ones between texts, and where each token went."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(tokens)) + REACH * (text + 1)
    padded = np.full(len(tokens) + REACH * len(first), CLASSES, np.int32)
    padded[place] = tokens
    return padded, place


NEIGHBOURS = np.array([*range(-REACH, 0), *range(1, REACH + 1)])


def output_layer(weights: dict[str, np.ndarray]) -> np.ndarray:
    """The weights that turn a hidden layer, followed by a one, into a logit for each class."""
    return np.vstack([weights["outer"], weights["outer_bias"]])


def class_logits(hidden: np.ndarray, layer: np.ndarray) -> np.ndarray:
    """Logits whose exponentials are finite. No part of the hidden layer exceeds one, so only steep weights need a shift."""
    logits = hidden @ layer
    if np.abs(layer).sum(axis=0).max() > SAFE_LOGIT:
        logits -= logits.max(axis=1, keepdims=True)
    return logits


def log_probabilities(weights: dict[str, np.ndarray], padded: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Log probability of the token at each place, given its neighbours alone."""
    # What a class adds to the hidden layer depends only on where it stands, so it is looked up.
    parts = [weights["embedding"] @ inner for inner in np.split(weights["inner"], 2 * REACH)]
    parts[0] += weights["inner_bias"]
    layer, ones = output_layer(weights), np.ones(CLASSES, np.float32)
    out = np.empty(len(place), np.float64)
    for at in range(0, len(place), SCORE_ROWS):
        here = place[at : at + SCORE_ROWS]
        hidden = np.ones((len(here), HIDDEN + 1), np.float32)
        seen = parts[0].take(padded[here + NEIGHBOURS[0]], axis=0)
        for part, offset in zip(parts[1:], NEIGHBOURS[1:], strict=True):
            seen += part.take(padded[here + offset], axis=0)
        np.tanh(seen, out=hidden[:, :HIDDEN])
        logits = class_logits(hidden, layer)
        own = logits[np.arange(len(here)), padded[here]]
        out[at : at + len(here)] = own - np.log(np.exp(logits, out=logits) @ ones)
    return out


def train(weights: dict[str, np.ndarray], squares: dict[str, np.ndarray], padded: np.ndarray, place: np.ndarray, rate: float) -> None:
    """Improve the weights in place by adaptive gradient steps over the tokens at ``place``."""
    ones = np.ones(CLASSES, np.float32)
    cells = np.arange(weights["embedding"].size).reshape(-1, EMBEDDED)
    for at in range(0, len(place), STEP_ROWS):
        here = place[at : at + STEP_ROWS]
        around = padded[here[:, None] + NEIGHBOURS]
        seen = weights["embedding"].take(around, axis=0).reshape(len(here), -1)
        hidden = np.ones((len(here), HIDDEN + 1), np.float32)
        np.tanh(seen @ weights["inner"] + weights["inner_bias"], out=hidden[:, :HIDDEN])
        # Each row of errors is left too large by its sum of exponentials; the narrow hidden layer makes up for it.
        error = class_logits(hidden, output_layer(weights))
        sums = np.exp(error, out=error) @ ones
        error[np.arange(len(here)), padded[here]] -= sums
        scale = (1 / (sums * len(here)))[:, None]
        hidden = hidden[:, :HIDDEN]
        back = (error @ weights["outer"].T) * scale * (1 - hidden**2)
        embedding = np.bincount(cells.take(around, axis=0).ravel(), (back @ weights["inner"].T).ravel(), cells.size)
        gradients = {
            "embedding": embedding.reshape(-1, EMBEDDED).astype(np.float32),
            "inner": seen.T @ back,
            "inner_bias": back.sum(axis=0),
            "outer": (error.T @ (hidden * scale)).T,
            "outer_bias": scale[:, 0] @ error,
        }
        for name, gradient in gradients.items():
            squares[name] += gradient**2
            weights[name] -= rate * gradient / np.sqrt(squares[name] + 1e-8)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_groups(batch.column("text")):
            words, times = np.unique(word_hashes(data, offsets)[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "times": times})


def _train_part(
    batches: Iterator[pa.RecordBatch], shared, number: int, rounds: int, rate: float
) -> Iterator[pa.RecordBatch]:
    """Train on one part of the corpus; returns the weights times the number of words trained on."""
    model: WindowModel = shared.value
    weights = {name: value.copy() for name, value in model.weights.items()}
    squares = {name: np.full_like(value, 1e-3) for name, value in weights.items()}
    trained = 0
    for batch in batches:
        for _, data, offsets in text_groups(batch.column("text")):
            words, first = word_hashes(data, offsets)
            padded, place = windows(model.tokens(words), first)
            # A word's place in its text decides its round, however the corpus is split.
            within = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
            masked = np.random.default_rng(number).permutation(place[within % rounds == number])
            train(weights, squares, padded, masked, rate)
            trained += len(masked)
    if trained:
        values = flat(weights).astype(np.float64) * trained
        yield pa.RecordBatch.from_pydict(
            {"weight": np.arange(len(values), dtype=np.int32), "total": values, "trained": np.full(len(values), trained)}
        )


def fit_window_model(
    documents: DataFrame, text_column: str = "text", rounds: int = ROUNDS, rate: float = 0.05, common: int = COMMON
) -> CorpusModel:
    """Count words and train over all documents. Without any words the model stays untrained.

    The table of word counts grows with the corpus and stays in Spark. What reaches the
    driver is bounded: one value for each weight, and fewer than ``common`` words.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(text_column).alias("text"))
    counts = materialize(
        texts.mapInArrow(_count_words, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    )
    frequent = counts.orderBy(F.desc("times"), "word").limit(WORDS).toPandas()
    hashes = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    # The remainder of an unsigned hash by a power of two is its lowest bits.
    sums = counts.groupBy(F.col("word").bitwiseAND(SHARED - 1).alias("class")).agg(F.sum("times").alias("times")).toPandas()
    totals = np.ones(SHARED)
    np.add.at(totals, sums["class"].to_numpy(np.int64), sums["times"].to_numpy(np.int64))
    np.subtract.at(totals, (hashes % np.uint64(SHARED)).astype(np.int64), frequent["times"].to_numpy(np.int64))
    known = counts.where(F.col("times") > int(sums["times"].sum()) / common).toPandas()
    common_hashes = known["word"].to_numpy(np.int64).view(np.uint64)
    by_hash = np.argsort(common_hashes)
    looked_up = (common_hashes[by_hash], known["times"].to_numpy(np.int64)[by_hash], totals)
    model = WindowModel(hashes[order], order.astype(np.int32), initial_weights(), *looked_up)
    for number in range(rounds):
        shared = spark.sparkContext.broadcast(model)
        step = rate / (number + 1)
        averaged = (
            texts.mapInArrow(
                lambda batches, shared=shared, number=number, step=step: _train_part(batches, shared, number, rounds, step),
                "weight int, total double, trained long",
            )
            .groupBy("weight")
            .agg((F.sum("total") / F.sum("trained")).alias("value"))
            .toPandas()
            .sort_values("weight")
        )
        if len(averaged):
            model = replace(model, weights=unflat(averaged["value"].to_numpy()))
    return CorpusModel(model, counts)


_SCORED = "doc_id long, row long, word long, copies long, n_words long, log_likelihood double"


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """One row per text, and one for each of its words whose count is still to be looked up."""
    model: WindowModel = shared.value
    names = [field.split()[0] for field in _SCORED.split(", ")]
    for batch in batches:
        for row, data, offsets in text_groups(batch.column("text")):
            words, first = word_hashes(data, offsets)
            tokens = model.tokens(words)
            padded, place = windows(tokens, first)
            shares, rare = model.shares(words, tokens)
            total = np.concatenate([[0], np.cumsum(log_probabilities(model.weights, padded, place) + shares)])
            ids, rows = (batch.column(name).slice(row, len(first) - 1) for name in ("doc_id", "row"))
            # A text's own row has its row hash for a word, which spreads these rows over the join.
            ones = np.ones(len(ids), np.int64)
            columns = [ids, rows, rows, ones, np.diff(first), total[first[1:]] - total[first[:-1]]]
            yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], names)
            places = np.flatnonzero(rare)
            text = pa.array(np.searchsorted(first, places, side="right") - 1)
            none = pa.array(np.zeros(len(places), np.int64))
            columns = [ids.take(text), rows.take(text), pa.array(words[places].view(np.int64)), none, none]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.zeros(len(places)))], names)


def score_documents(spark: SparkSession, model: CorpusModel, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``log_likelihood`` and its mean per word.

    A text without words, or null, has a log likelihood of 0 and a null mean.
    A word that the corpus lacks counts like one that it has once. Repeated
    rows get equal scores; other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(model.window)
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    parts = rows.withColumn("row", F.xxhash64("doc_id", "text")).mapInArrow(lambda batches: _score(batches, shared), _SCORED)
    # The log of a count of one is zero, so such words need no partner.
    joined = parts.join(model.counts.where("times > 1"), "word", "left")
    count = F.when(F.col("copies") == 0, F.log(F.coalesce("times", F.lit(1)))).otherwise(0.0)
    scored = (
        joined.groupBy("doc_id", "row")
        .agg(
            F.sum("copies").alias("copies"),
            F.sum("n_words").alias("n_words"),
            F.sum(F.col("log_likelihood") + count).alias("log_likelihood"),
        )
        .select(
            "doc_id",
            (F.col("n_words") / F.col("copies")).cast("long").alias("n_words"),
            (F.col("log_likelihood") / F.col("copies")).alias("log_likelihood"),
            F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
        )
        .drop("copy")
    )
    return scored.withColumn(
        "mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    )
