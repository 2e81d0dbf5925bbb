"""A packed R-tree over vectors, searched by inner product.

The box around some vectors bounds each component from both sides. Summed over
components, that gives an interval which holds the inner product of a query with
every vector inside the box.
"""

from __future__ import annotations

import numpy as np

LEAF = 256
FANOUT = 8
_NONE = np.iinfo(np.int64).max


def tiled_order(matrix: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Row numbers that put near rows together, by sort-tile-recursive packing.

    Rows are sorted by the component that varies most and cut into two slabs of
    whole leaves, each slab by the next component, and so on.
    """
    if not matrix.size:
        return np.arange(len(matrix))
    axes = np.argsort(-matrix.astype(float).var(0), kind="stable")

    def tiles(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        if len(rows) <= leaf:
            return [rows]
        rows = rows[np.argsort(matrix[rows, axes[depth % len(axes)]], kind="stable")]
        cut = leaf * ((-(-len(rows) // leaf) + 1) // 2)
        return tiles(rows[:cut], depth + 1) + tiles(rows[cut:], depth + 1)

    return np.concatenate(tiles(np.arange(len(matrix)), 0))


def score_type(*matrices: np.ndarray) -> type:
    """A float type in which inner products of ``matrices`` are exact.

    Beyond 53 bits that is the machine's extended type, exact to 64 bits.
    """
    bound = matrices[0].shape[1]
    for matrix in matrices:
        bound *= max(abs(int(matrix.max(initial=0))), abs(int(matrix.min(initial=0))), 1)
    return np.float64 if bound < 1 << 53 else np.longdouble


def whole_scores(scores: np.ndarray) -> np.ndarray:
    """Scores as 64-bit integers; beyond 64 bits, the nearest one."""
    large = scores >= 2.0**63
    return np.where(large, _NONE, np.where(large, 0, np.maximum(scores, -(2.0**63))).astype(np.int64))


def score_bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each query with any vector of each box."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


class ScoreTree:
    """The tree over ``vectors``, which are in ``tiled_order``."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        starts = np.arange(0, len(ids), LEAF)
        low, high = np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts)
        tops = np.arange(0, len(starts), FANOUT)
        #: Leaves come first, then the nodes above them.
        self.leaves = len(starts)
        self.low = np.concatenate([low, np.minimum.reduceat(low, tops)])
        self.high = np.concatenate([high, np.maximum.reduceat(high, tops)])

    def search(self, queries: np.ndarray, labels: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
        """Each query's ``k`` highest scores in each of its score windows.

        ``low`` and ``high`` hold one column per window, bounds included. Only
        rows with the query's label take part if ``same``, else only the others;
        ``own`` is the query's own row here, or -1. Returns ids and scores by
        query, window and rank, with -inf where fewer rows qualify. Ties go to
        the smaller id.

        Every query has a queue of boxes and always opens the one with the
        highest possible score next. Boxes outside its windows, or strictly
        below the k-th score found so far, are never opened.
        """
        kind = score_type(queries, self.vectors)
        queries, vectors = queries.astype(kind), self.vectors.astype(kind)
        box_low, box_high = self.low.astype(kind), self.high.astype(kind)
        count, windows = low.shape
        ids, top = np.full((count * windows, k), _NONE), np.full((count * windows, k), -np.inf, kind)
        need = low.astype(kind)
        least, most = np.zeros((count, len(self.low)), kind), np.full((count, len(self.low)), -np.inf, kind)

        def enqueue(who: np.ndarray, boxes: slice) -> None:
            least[who, boxes], most[who, boxes] = score_bounds(queries[who], box_low[boxes], box_high[boxes])

        enqueue(np.arange(count), slice(self.leaves, None))
        live = np.arange(count)
        while len(live):
            turn = most[live].argmax(1)
            best = most[live, turn]
            going = best >= need[live].min(1)
            live, turn, best = live[going], turn[going], best[going]
            useful = ((best[:, None] >= need[live]) & (least[live, turn][:, None] <= high[live])).any(1)
            most[live, turn] = -np.inf
            for box in np.unique(turn[useful]).tolist():
                who = live[useful & (turn == box)]
                if box >= self.leaves:
                    first = (box - self.leaves) * FANOUT
                    enqueue(who, slice(first, min(first + FANOUT, self.leaves)))
                    continue
                rows = slice(box * LEAF, (box + 1) * LEAF)
                scores = queries[who] @ vectors[rows].T
                fits = (self.labels[rows] == labels[who][:, None]) == same
                fits &= np.arange(len(self.ids))[rows] != own[who][:, None]
                for window in range(windows):
                    asked, found = np.nonzero(fits & (scores >= need[who, window][:, None]) & (scores <= high[who, window][:, None]))
                    if len(asked):
                        slots = who * windows + window
                        self._merge(ids, top, slots, asked, self.ids[rows][found], scores[asked, found])
                        need[who, window] = np.maximum(need[who, window], top[slots, -1])
        return ids.reshape(count, windows, k), top.reshape(count, windows, k)

    @staticmethod
    def _merge(ids: np.ndarray, top: np.ndarray, slots: np.ndarray, asked: np.ndarray, new_ids: np.ndarray, scores: np.ndarray) -> None:
        """Put new finds into the ranked lists of ``slots``."""
        changed = np.unique(asked)
        k = top.shape[1]
        slot = np.concatenate([np.repeat(changed, k), asked])
        all_ids = np.concatenate([ids[slots[changed]].ravel(), new_ids])
        all_scores = np.concatenate([top[slots[changed]].ravel(), scores])
        order = np.lexsort((all_ids, -all_scores, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = rank < k
        ids[slots[slot[kept]], rank[kept]] = all_ids[order][kept]
        top[slots[slot[kept]], rank[kept]] = all_scores[order][kept]
