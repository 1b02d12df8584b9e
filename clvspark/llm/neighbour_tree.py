"""A multiway hyperplane tree that tells which groups of vectors can hold wanted neighbours.

Each inner node has ``FANOUT`` split points, and a vector goes to the side of
the nearest. The node also keeps, for every pair of split point and side, the
least and greatest distance of the side's vectors from that point. A query
that asks for distances in some window needn't visit a side if, by the
triangle inequality, its range allows none of them.

Neighbours are ranked by inner product. All vectors are lifted by one more
coordinate onto a sphere; there the inner product with a query falls as the
distance grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.vectors import matrix

FANOUT = 8


class NeighbourTree:
    """Split points of all nodes with their sides, and the ranges of distances between them.

    ``sides`` gives for every node what lies behind each of its split points:
    another node, or ``-1 - leaf``. Node 0 is the root. ``points`` holds
    ``row``, ``label`` and ``vector`` of all vectors that are split points.
    """

    def __init__(self, sample: pd.DataFrame, width: int, norm: float, leaf_share: float):
        self.width, self.norm = width, max(norm, 1.0)
        sample = sample.drop_duplicates("vector").reset_index(drop=True)
        lifted = self._lift(matrix(list(sample["vector"]), width))
        chosen, sides, parts, self.leaves = [], [], [np.arange(len(sample))], 0
        least = max(2 * FANOUT, leaf_share * len(sample))
        while parts and (chosen or len(parts[0]) >= least):
            part = parts.pop(0)
            # Each split point is the one farthest from those before it, the first from the part's mean.
            nearest = np.linalg.norm(lifted[part] - lifted[part].mean(axis=0), axis=1)
            own, side = [], np.zeros(len(part), np.int64)
            for k in range(FANOUT):
                own.append(part[nearest.argmax()])
                away = np.linalg.norm(lifted[part] - lifted[own[-1]], axis=1)
                closer = away < nearest if k else np.ones(len(part), bool)
                nearest, side = np.where(closer, away, nearest), np.where(closer, k, side)
            for k in range(FANOUT):
                held = part[side == k]
                if len(held) >= least:
                    parts.append(held)
                    sides.append(len(chosen) // FANOUT + len(parts))
                else:
                    sides.append(-1 - self.leaves)
                    self.leaves += 1
            chosen += own
        self.leaves = max(self.leaves, 1)
        self.points = sample.iloc[np.unique(np.array(chosen, np.int64))].reset_index(drop=True)
        self._lifted = lifted[chosen]
        self.sides = np.array(sides, np.int64).reshape(-1, FANOUT)
        self.least = np.full((len(chosen), FANOUT), np.inf)
        self.greatest = np.full((len(chosen), FANOUT), -np.inf)

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        rows = vectors.astype(np.float64)
        return np.column_stack([rows, np.sqrt(np.maximum(self.norm**2 - (rows**2).sum(axis=1), 0))])

    def _distances(self, lifted: np.ndarray) -> np.ndarray:
        squares = (lifted**2).sum(axis=1)[:, None] + self.norm**2 - 2 * lifted @ self._lifted.T
        return np.sqrt(np.maximum(squares, 0)).reshape(len(lifted), -1, FANOUT)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        node = np.zeros(len(vectors), np.int64)
        if not len(self.sides):
            return node
        away = self._distances(self._lift(vectors))
        inner = np.arange(len(vectors))
        while len(inner):
            at = node[inner]
            node[inner] = self.sides[at, away[inner, at].argmin(axis=1)]
            inner = inner[node[inner] >= 0]
        return -1 - node

    def widen(self, vectors: np.ndarray, leaves: np.ndarray) -> None:
        """Let the ranges on the way to its leaf hold each vector."""
        if not len(self.sides):
            return
        away = self._distances(self._lift(vectors))
        above = {int(side): divmod(i, FANOUT) for i, side in enumerate(self.sides.ravel())}
        for leaf in np.unique(leaves).tolist():
            near, below = away[leaves == leaf], -1 - leaf
            while below:
                node, side = above[below]
                points = slice(node * FANOUT, (node + 1) * FANOUT)
                self.least[points, side] = np.minimum(self.least[points, side], near[:, node].min(axis=0))
                self.greatest[points, side] = np.maximum(self.greatest[points, side], near[:, node].max(axis=0))
                below = node

    def visits(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves can hold a vector whose inner product with the query lies from ``low`` to ``high``."""
        out = np.zeros((len(queries), self.leaves), bool)
        if not len(self.sides):
            out[:] = True
            return out
        lifted = np.column_stack([queries.astype(np.float64), np.zeros(len(queries))])
        away = self._distances(lifted)
        squares = (lifted**2).sum(axis=1) + self.norm**2
        slack = 1e-6 * (self.norm + np.sqrt(squares))
        inner = (np.sqrt(np.maximum(squares - 2 * high, 0)) - slack)[:, None, None]
        outer = (np.sqrt(np.maximum(squares - 2 * low, 0)) + slack)[:, None, None]
        reached = np.zeros((len(queries), len(self.sides)), bool)
        reached[:, 0] = True
        for node, sides in enumerate(self.sides):
            ranges = slice(node * FANOUT, (node + 1) * FANOUT)
            point = away[:, node, :, None]
            least, greatest = self.least[ranges], self.greatest[ranges]
            missed = (least > greatest) | (point - greatest > outer) | (least - point > outer) | (point + greatest < inner)
            open_sides = reached[:, node, None] & ~missed.any(axis=1)
            for k, side in enumerate(sides):
                (reached if side >= 0 else out)[:, side if side >= 0 else -1 - side] = open_sides[:, k]
        return out


def plant_tree(rows: DataFrame, leaf_rows: int, sample_rows: int) -> NeighbourTree:
    """Choose split points from at most ``sample_rows`` rows of a stored table with ``row, label, vector``.

    Leaves will hold about ``leaf_rows`` rows, or more when the sample is too
    small to part them.
    """

    def norms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = matrix(batch.column(0).to_pylist()).astype(np.float64)
            norm = np.sqrt((found**2).sum(axis=1)).max(initial=0)
            yield pa.RecordBatch.from_arrays([pa.array([len(found)]), pa.array([found.shape[1]]), pa.array([norm])], ["n", "width", "norm"])

    sizes = rows.select("vector").mapInArrow(norms, "n long, width long, norm double").agg(F.sum("n"), F.max("width"), F.max("norm")).first()
    count, width, norm = sizes[0] or 0, sizes[1] or 0, sizes[2] or 0.0
    if norm**2 >= 2**53:
        raise ValueError("inner products of these vectors are too large to be exact")
    sample = rows.select("row", "label", "vector").orderBy(F.xxhash64("row"), "row").limit(sample_rows).toPandas()
    sample["vector"] = sample["vector"].map(bytes)
    return NeighbourTree(sample, width, norm, leaf_rows / max(count, 1))


def measure_ranges(tree: NeighbourTree, placed: DataFrame) -> None:
    """Set the tree's ranges to those of all vectors in a stored table with ``leaf, vector``."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                tree.widen(matrix(part.column(1).to_pylist(), tree.width), part.column(0).to_numpy())
        point, side = np.nonzero(tree.least <= tree.greatest)
        columns = [point, side, tree.least[point, side], tree.greatest[point, side]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["point", "side", "least", "greatest"])

    found = placed.select("leaf", "vector").mapInArrow(ranges, "point long, side long, least double, greatest double")
    found = found.groupBy("point", "side").agg(F.min("least").alias("least"), F.max("greatest").alias("greatest")).toPandas()
    tree.least[found["point"], found["side"]] = found["least"]
    tree.greatest[found["point"], found["side"]] = found["greatest"]
