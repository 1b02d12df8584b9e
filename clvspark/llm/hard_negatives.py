"""Hard negatives for contrastive training: the most similar vectors of other labels, by an exact tree search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvspark.llm.neighbour_tree import NeighbourTree, measure_ranges, plant_tree
from clvspark.llm.vectors import matrix, whole_vectors
from clvspark.workspace import table_path, write_table

#: Rows and queries that one task compares; more of either are dealt over further tasks.
BLOCK = 1 << 15
#: Queries whose distances are measured at once.
_SLICE = 256

_QUERY = "query string, row long, label string, vector binary, low double, high double"


def _wanted(scores: np.ndarray, rows, queries, same_label: bool) -> np.ndarray:
    """Scores of the rows that answer each query; all others become minus infinity."""
    equal = queries["label"].to_numpy()[:, None] == rows["label"].to_numpy()[None, :]
    fits = (equal == same_label) & (queries["row"].to_numpy()[:, None] != rows["row"].to_numpy()[None, :])
    fits &= (scores >= queries["low"].to_numpy()[:, None]) & (scores <= queries["high"].to_numpy()[:, None])
    return np.where(fits, scores, -np.inf)


def _route(tree: NeighbourTree, blocks: dict[int, tuple[int, int]], count: int, same_label: bool):
    """Send each query to the blocks of those leaves that can hold one of its first ``count`` answers.

    The split points are vectors of the table, too. So the answers among them
    tell how similar the last wanted answer must be at least.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = matrix(list(tree.points["vector"]), tree.width).astype(np.float64)
        for whole in batches:
            for start in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(start, _SLICE)
                queries = batch.to_pandas()
                vectors = matrix(list(queries["vector"]), tree.width)
                if len(tree.points) >= count:
                    scores = _wanted(vectors.astype(np.float64) @ points.T, tree.points, queries, same_label)
                    queries["low"] = np.maximum(queries["low"], np.partition(scores, -count, axis=1)[:, -count])
                visits = tree.visits(vectors, queries["low"].to_numpy(), queries["high"].to_numpy())
                at, block, leaves = [], [], []
                for i, reached in enumerate(visits):
                    held: dict[int, list[int]] = {}
                    for leaf in np.flatnonzero(reached).tolist():
                        first, parts = blocks.get(leaf, (0, 0))
                        for b in range(first, first + parts):
                            held.setdefault(b, []).append(leaf)
                    at += [i] * len(held)
                    block += held
                    leaves += held.values()
                sent = batch.set_column(4, "low", pa.array(queries["low"])).take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*sent.columns, pa.array(block, pa.int64()), pa.array(leaves, pa.list_(pa.int32()))], [*sent.schema.names, "block", "leaves"]
                )

    return run


def _compare(count: int, same_label: bool):
    """The first answers to each query among the rows of one block, leaf by leaf."""

    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        width = max((len(v) // 4 for side in (rows, queries) for v in side["vector"]), default=0)
        rows = rows.sort_values(["vec_id", "row"], ignore_index=True)
        vectors, asked = (matrix(list(side["vector"]), width).astype(np.float64) for side in (rows, queries))
        visits = queries["leaves"].reset_index(drop=True).explode()
        visitors = visits.index.to_series().groupby(visits.to_numpy()).agg(list)
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for leaf, members in rows.groupby("leaf").indices.items():
            at_once = max(1, (1 << 22) // len(members))
            for start in range(0, len(visitors.get(leaf, [])), at_once):
                some = np.array(visitors[leaf][start : start + at_once])
                scores = _wanted(asked[some] @ vectors[members].T, rows.iloc[members], queries.iloc[some], same_label)
                each = np.arange(len(some))
                for _ in range(min(count, len(members))):
                    best = scores.argmax(axis=1)  # the first of equal scores, so the smallest id
                    score = scores[each, best]
                    hit = score > -np.inf
                    found.append((some[hit], members[best[hit]], score[hit]))
                    scores[each, best] = -np.inf
        query, row, score = (np.concatenate(part) for part in zip(*found))
        answers = rows.iloc[row]
        out = pd.DataFrame({
            "query": queries["query"].to_numpy()[query], "vec_id": answers["vec_id"].to_numpy(), "row": answers["row"].to_numpy(), "score": score.astype(np.int64)
        })
        return out.sort_values(["query", "score", "vec_id", "row"], ascending=[True, False, True, True]).groupby("query").head(count)

    return run


class _Search:
    """A table of vectors, dealt over the leaves of a tree, that answers exact nearest-neighbour queries."""

    def __init__(self, rows: DataFrame, leaf_rows: int, sample_rows: int):
        self._spark = rows.sparkSession
        self._tree = tree = plant_tree(rows, leaf_rows, sample_rows)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = [tree.place(matrix(batch.column(3).slice(s, 1024).to_pylist(), tree.width)) for s in range(0, batch.num_rows, 1024)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.concatenate([np.zeros(0, np.int64), *leaves]), pa.int32())], [*batch.schema.names, "leaf"]
                )

        placed = rows.select("row", "vec_id", "label", "vector").mapInArrow(place, "row long, vec_id long, label string, vector binary, leaf int")
        self._placed = write_table(placed, table_path(self._spark, "llm_tree_leaves"))
        measure_ranges(tree, self._placed)
        # Small leaves share a block; a large one is dealt over several. There are as many sizes as leaves.
        self._blocks, block, filled = {}, 0, 0
        for leaf, size in self._placed.groupBy("leaf").count().orderBy("leaf").collect():
            if filled and filled + size > BLOCK:
                block, filled = block + 1, 0
            parts = -(-size // BLOCK)
            self._blocks[leaf] = (block, parts)
            block, filled = (block, filled + size) if parts == 1 else (block + parts, 0)

    def first(self, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
        """The first ``count`` answers to each query: by falling score, then by id.

        An answer is another row with the same label, or another label, whose
        score lies from ``low`` to ``high``.
        """
        sent = queries.mapInArrow(_route(self._tree, self._blocks, count, same_label), f"{_QUERY}, block long, leaves array<int>")
        sent = write_table(sent, table_path(self._spark, "llm_tree_queries"))
        parts = sent.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
        dealt = self._spark.createDataFrame([(leaf, *b) for leaf, b in self._blocks.items()], "leaf int, first long, over int")
        rows = self._placed.join(dealt, "leaf").withColumn("block", F.col("first") + F.pmod("row", "over")).drop("first", "over")
        rows = rows.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        asked = sent.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("query"), F.col("parts")).cast("int")).drop("parts")
        found = rows.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(
            _compare(count, same_label), "query string, vec_id long, row long, score long"
        )
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    leaf_rows: int = 256, sample_rows: int = 8192, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest vectors of the same label, the nearest ones of other labels.

    Entries are multiplied by ``scale`` and rounded down; similarity is the
    inner product of these whole numbers. An anchor is a row for which the
    condition ``anchors`` holds. Its positives are the first ``positives``
    other rows of its label, by falling score and then by id. A positive's
    negatives are the first ``negatives`` rows of other labels that score no
    higher than the positive, and at least ``least_percent`` of its score:
    anything closer may be a positive in truth.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. The result is exact: ``leaf_rows`` and ``sample_rows``
    (the vectors from which split points are chosen) only decide its cost.

    Rows with a null id or label, or a vector that is null or holds null or
    non-finite entries, take no part. A shorter vector counts as filled up
    with zeros. Rows that repeat an id or a vector are rows of their own. A
    positive with a score below zero has no negatives. An empty table gives no
    rows. Ids are whole numbers; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"), vector_col
    ).where("vec_id is not null and label is not null")
    rows = whole_vectors(rows, vector_col, scale).withColumn("row", F.monotonically_increasing_id())
    rows = write_table(rows, table_path(spark, "llm_labelled_vectors"))
    search = _Search(rows, leaf_rows, sample_rows)
    asked = rows.where("anchor").withColumnRenamed("vec_id", "anchor_id")
    everything = asked.select(
        F.col("row").cast("string").alias("query"), "row", "label", "vector", F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")
    )
    near = search.first(everything, positives, same_label=True).select(
        F.col("query").cast("long").alias("row"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place")
    )
    pairs = asked.join(near, "row").withColumn("query", F.concat_ws("/", "row", "place"))
    pairs = write_table(pairs, table_path(spark, "llm_anchor_positives"))
    # The least whole score that is at least this part of the positive's.
    least = F.ceil(F.col("positive_score").cast("decimal(20,0)") * least_percent / 100)
    windows = pairs.select("query", "row", "label", "vector", least.cast("double").alias("low"), F.col("positive_score").cast("double").alias("high"))
    far = search.first(windows, negatives, same_label=False).select("query", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"), "rank")
    return pairs.join(far, "query").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
