"""Document quality from its lines: a linear-chain conditional random field labels each line good or bad.

A line is judged by its own shape and that of its neighbours; the chain lets
labels of adjacent lines support each other. The length-weighted share of bad
text, by the chain's marginals, is turned into a probability for the document.
Only documents are labelled, so training also settles which lines of a bad
document are the bad ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.hashed_words import text_groups, word_hashes

#: The most labelled documents that the model is fitted on.
TRAINING_DOCUMENTS = 4000
GROUP_BYTES = 2 << 20


def _byte_class(*characters: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[[ord(c) for group in characters for c in group]] = 1
    return table


LOWER = _byte_class("abcdefghijklmnopqrstuvwxyz")
UPPER = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGIT = _byte_class("0123456789")
STOP = _byte_class(".,;:?")
SYMBOL = _byte_class("#$%&*+<=>@\\^_`{|}~[]/")
BANG = _byte_class("!")


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all lines, and each text's first line. Every text has at least one line."""
    breaks = np.flatnonzero(data == ord("\n")) + 1
    starts = np.sort(np.concatenate([breaks, offsets[:-1]]), kind="stable")
    # A break at the very end of a text opens an empty last line where the next text begins.
    first = np.searchsorted(breaks, offsets[:-1], side="right") + np.arange(len(offsets) - 1)
    ends = np.append(starts[1:], len(data))
    length = ends - starts
    padded = np.append(data, np.uint8(0))

    def count(table: np.ndarray) -> np.ndarray:
        return np.where(length > 0, np.add.reduceat(table[padded], starts, dtype=np.int64), 0)

    hashes, word = word_hashes(data, np.append(starts, len(data)))
    same = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])
    words = np.diff(word)
    repeats = np.where(words > 1, same[np.maximum(word[1:] - 1, 0)] - same[word[:-1]], 0)
    lower, upper, some = count(LOWER), count(UPPER), np.maximum(words, 1)
    own = np.stack(
        [
            upper / np.maximum(lower + upper, 1),
            np.minimum(count(SYMBOL) / some, 3),
            np.minimum(count(BANG) / some, 3),
            np.minimum(count(DIGIT) / some, 3),
            np.minimum(count(STOP) / some, 1),
            repeats / some,
            np.minimum(length / some, 30) / 10,
            np.log1p(length) / 5,
            words == 0,
        ],
        axis=1,
    )
    return own, length, np.append(first, len(starts))


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after it (zeros at the ends), and a constant."""
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))])


def _step(odds: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Pass log odds of a bad line on to its neighbour; ``pair[a, b]`` scores label a next to label b."""
    return np.logaddexp(pair[1, 1] + odds, pair[0, 1]) - np.logaddexp(pair[1, 0] + odds, pair[0, 0])


def chain_messages(unary: np.ndarray, first: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of every line, for all texts at once."""
    forward, backward = np.zeros(len(unary)), np.zeros(len(unary))
    lines = np.diff(first)
    order = np.argsort(-lines, kind="stable")
    begin, end = first[:-1][order], first[1:][order]
    longest = lines[order]
    for at in range(1, int(longest[0]) if len(longest) else 0):
        texts = np.searchsorted(-longest, -at, side="left")
        here = begin[:texts] + at
        forward[here] = _step(forward[here - 1] + unary[here - 1], pair)
        here = end[:texts] - 1 - at
        backward[here] = _step(backward[here + 1] + unary[here + 1], pair.T)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features, scores of adjacent labels, and how bad text lowers a document's odds."""

    weights: np.ndarray
    pair: np.ndarray
    offset: float
    slope: float

    def bad_lines(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        unary = features @ self.weights
        forward, backward = chain_messages(unary, first, self.pair)
        return _sigmoid(unary + forward + backward)

    def scores(self, bad: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        return _sigmoid(self.offset - self.slope * bad_share(bad, length, first))


def bad_share(bad: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The share of each text that lies in bad lines, on a scale that also tells small shares apart."""
    size = length + 1.0
    share = np.add.reduceat(bad * size, first[:-1]) / np.add.reduceat(size, first[:-1])
    return np.log(share + 0.01) - np.log(0.01)


def _fit_chain(features, first, labels, weights, pair, rounds=100, rate=0.1, decay=1e-5):
    """Raise the likelihood of the line labels by gradient steps of adapted length (Adam)."""
    inner = np.ones(len(labels), bool)
    inner[first[1:] - 1] = False
    left = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[left], labels[left + 1]), 1)
    theta = np.concatenate([weights, pair.ravel()])
    mean, spread = np.zeros(len(theta)), np.zeros(len(theta))
    for step in range(1, rounds + 1):
        weights, pair = theta[:-4], theta[-4:].reshape(2, 2)
        unary = features @ weights
        forward, backward = chain_messages(unary, first, pair)
        wrong = labels - _sigmoid(unary + forward + backward)
        a, b = (forward + unary)[left], (backward + unary)[left + 1]
        joint = np.stack([pair[0, 0] + 0 * a, pair[0, 1] + b, pair[1, 0] + a, pair[1, 1] + a + b])
        joint = np.exp(joint - joint.max(axis=0))
        expected = (joint / joint.sum(axis=0)).sum(axis=1)
        gradient = np.concatenate([wrong @ features, seen.ravel() - expected]) / len(labels) - decay * theta
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return theta[:-4], theta[-4:].reshape(2, 2)


def _fit_logistic(design: np.ndarray, y: np.ndarray, rounds: int = 50, decay: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by damped Newton steps."""
    theta = np.zeros(design.shape[1])
    for _ in range(rounds):
        p = _sigmoid(design @ theta)
        hessian = (design * (p * (1 - p))[:, None]).T @ design + decay * np.eye(len(theta))
        theta = theta + np.clip(np.linalg.solve(hessian, design.T @ (y - p) - decay * theta), -2, 2)
    return theta


def fit(own: np.ndarray, length: np.ndarray, first: np.ndarray, good: np.ndarray, passes: int = 2) -> LineModel:
    """Fit on labelled texts. Lines of good texts are good; which lines of bad ones are bad is refined in passes.

    At first each line is judged by itself, so that a good line is not taken
    for a bad one because of its company.
    """
    features = with_neighbours(own, first)
    text = np.repeat(np.arange(len(good)), np.diff(first))
    suspect = good[text] == 0
    alone = [*range(own.shape[1]), features.shape[1] - 1]
    weights, pair = np.zeros(features.shape[1]), np.zeros((2, 2))
    weights[alone] = _fit_logistic(features[:, alone], suspect.astype(float), decay=1.0)
    bad = _sigmoid(features @ weights)
    for _ in range(passes):
        worst = np.maximum.reduceat(bad, first[:-1])[text]
        labels = (suspect & ((bad > 0.5) | (bad == worst))).astype(np.int64)
        weights, pair = _fit_chain(features, first, labels, weights, pair)
        bad = LineModel(weights, pair, 0, 0).bad_lines(features, first)
    share = bad_share(bad, length, first)
    offset, slope = _fit_logistic(np.stack([np.ones_like(share), -share], axis=1), good.astype(float))
    return LineModel(weights, pair, float(offset), float(slope))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for row, data, offsets in text_groups(batch.column("text"), GROUP_BYTES):
            own, length, first = line_features(data, offsets)
            packed = np.hstack([own, length[:, None]]).astype("<f8")
            rows = [packed[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_pydict(
                {"label": pa.array(labels[row : row + len(rows)], pa.int32()), "lines": pa.array(rows, pa.binary())}
            )


def fit_line_model(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "quality", most: int = TRAINING_DOCUMENTS,
) -> LineModel:
    """Fit on at most ``most`` labelled documents, chosen by a hash of the id.

    Null labels are skipped. Without both good and bad examples every text scores 1 or 0 alike.
    """
    chosen = (
        labels.where(F.col(label_column).isNotNull())
        .select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(most)
    )
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    found = (
        texts.join(F.broadcast(chosen), "_id")
        .select("label", "text")
        .mapInArrow(_feature_rows, "label int, lines binary")
        .orderBy("lines", "label")
        .toPandas()
    )
    good = found["label"].to_numpy(np.int64)
    if len(np.unique(good)) < 2:
        size = 3 * 9 + 1
        return LineModel(np.zeros(size), np.zeros((2, 2)), 20.0 if good.sum() or not len(good) else -20.0, 0.0)
    lines = [np.frombuffer(x, "<f8").reshape(-1, 10) for x in found["lines"]]
    rows = np.concatenate(lines)
    first = np.concatenate([[0], np.cumsum([len(x) for x in lines])])
    return fit(rows[:, :-1], rows[:, -1], first, good)


def quality_score(model: LineModel, text: Column) -> Column:
    """The probability that a text is good. Null counts as an empty text, which has one empty line."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [np.empty(0)]
        for _, data, offsets in text_groups(texts, GROUP_BYTES):
            own, length, first = line_features(data, offsets)
            parts.append(model.scores(model.bad_lines(with_neighbours(own, first), first), length, first))
        return pa.array(np.concatenate(parts))

    return score(text)
