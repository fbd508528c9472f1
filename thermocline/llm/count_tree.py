"""An R-tree over count vectors, which bounds how much two sets can share.

The items of a set are hashed into groups; the counts of the groups are a point.
Two sets share at most the sum of the smaller counts, so comparing points, or a
point with a box around many, rules out most pairs before any set is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GROUPS = 256
FANOUT = 16
#: Pairs whose bound is computed at once.
PAIRS = 1 << 15


def similar_enough(shared: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether a Jaccard similarity of ``percent`` is reached, given the sum of both set sizes."""
    return 100 * shared >= percent * (sizes - shared)


class CountTree:
    """Sets as leaves in the given order, packed by ``FANOUT`` into boxes, and those into larger boxes."""

    def __init__(self, sets: list[np.ndarray], percent: int, groups: int = GROUPS):
        self.percent = percent
        counts = np.zeros((len(sets), groups), np.int32)
        for row, items in enumerate(sets):
            counts[row] = np.bincount((items % np.uint64(groups)).astype(np.intp), minlength=groups)
        sizes = counts.sum(axis=1, dtype=np.int64)
        self.levels = [(counts, sizes)]
        while len(sizes) > FANOUT:
            edges = np.arange(0, len(sizes), FANOUT)
            counts, sizes = np.maximum.reduceat(counts, edges), np.minimum.reduceat(sizes, edges)
            self.levels.append((counts, sizes))

    def _may_link(self, rows: np.ndarray, boxes: np.ndarray, level: int) -> np.ndarray:
        """Which rows could be similar to a member of the box: its largest counts and its least size decide."""
        (points, own), (tops, least) = self.levels[0], self.levels[level]
        keep = np.empty(len(rows), bool)
        for at in range(0, len(rows), PAIRS):
            part = slice(at, at + PAIRS)
            shared = np.minimum(points[rows[part]], tops[boxes[part]]).sum(axis=1, dtype=np.int64)
            keep[part] = similar_enough(shared, own[rows[part]] + least[boxes[part]], self.percent)
        return keep

    def candidates(self, query_rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows (larger, smaller) that the bound can't rule out, a few hundred query rows at a time."""
        top = len(self.levels) - 1
        for begin in range(0, len(self.levels[0][1]), query_rows):
            queries = np.arange(begin, min(begin + query_rows, len(self.levels[0][1])))
            boxes = np.arange(len(self.levels[top][1]))
            rows, boxes = np.repeat(queries, len(boxes)), np.tile(boxes, len(queries))
            for level in range(top, -1, -1):
                ahead = boxes * FANOUT**level < rows
                rows, boxes = rows[ahead], boxes[ahead]
                keep = self._may_link(rows, boxes, level)
                rows, boxes = rows[keep], boxes[keep]
                if level:
                    inside = boxes[:, None] * FANOUT + np.arange(FANOUT)
                    rows, boxes = np.repeat(rows, FANOUT), inside.ravel()
                    exists = boxes < len(self.levels[level - 1][1])
                    rows, boxes = rows[exists], boxes[exists]
            yield rows, boxes


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the least row that it is connected to by links of enough similarity.

    Pairs that are connected already need no exact comparison.
    """
    label = np.arange(len(sets))
    vocabulary, numbered = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(items) for items in sets])
    items = np.split(numbered, np.cumsum(sizes)[:-1])
    present = np.zeros(len(vocabulary), bool)
    for rows, others in CountTree(sets, percent).candidates():
        order = np.argsort(rows, kind="stable")
        row_numbers, first = np.unique(rows[order], return_index=True)
        for row, near in zip(row_numbers, np.split(others[order], first[1:]), strict=True):
            present[items[row]] = True
            # In a dense group the first link often connects the row to all the others.
            for some in (near[:1], near[1:]):
                apart = some[label[some] != label[row]]
                shared = np.array([np.count_nonzero(present[items[other]]) for other in apart], np.int64)
                for other in apart[similar_enough(shared, sizes[row] + sizes[apart], percent)]:
                    low, high = sorted((label[row], label[other]))
                    label[label == high] = low
            present[items[row]] = False
    return label
