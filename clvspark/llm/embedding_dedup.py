"""Near-duplicate embeddings: an exact range join in cells around pivot vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.components import connected_components
from clvspark.workspace import table_path, write_table

#: Vectors of each side that one task compares at a time.
BLOCK = 2048


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the vector's doubles as bytes; null when it can't be compared."""
    for batch in batches:
        out = []
        for values in batch.column(2):
            v = np.array(values.as_py() or [], np.float64) + 0.0
            out.append(v.tobytes() if len(v) and np.isfinite(v).all() and v.any() else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())], ["vec_id", "label", "vector"])


def _unit(vectors: pd.Series | list) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(pivots: dict[int, np.ndarray], reach: float):
    """Assign a vector to its nearest pivot, and as a visitor to each cell within ``reach``.

    A vector within ``reach`` of a member of another cell is, by the triangle
    inequality, within ``reach`` of that cell's side of the plane halfway
    between the two pivots.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, vectors = (batch.column(i) for i in (0, 1, 2))
            raw = vectors.to_pylist()
            sizes = np.array([len(v) for v in raw])
            rows, cells = [], []
            for size in np.unique(sizes):
                where = np.flatnonzero(sizes == size)
                p = pivots[int(size)]
                near = _unit([raw[i] for i in where]) @ p.T
                home = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * p @ p.T, 0))[home]
                reached = near.max(axis=1, keepdims=True) - near <= reach * apart + 1e-9
                reached[np.arange(len(where)), home] = True
                r, c = np.nonzero(reached)
                rows.append(where[r])
                cells.append(np.where(c == home[r], c, -1 - c))  # a visitor's cell is negative
            rows, cells = np.concatenate(rows), np.concatenate(cells)
            at = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [ids.take(at), labels.take(at), vectors.take(at), pa.array(np.where(cells < 0, -1 - cells, cells), pa.int32()), pa.array(cells >= 0)],
                ["node", "label", "vector", "cell", "home"],
            )

    return run


def _compare(min_cosine: float):
    """Count links of the probes with the cell's own vectors and connect what they link."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        own, probes = group[~group["probe"]], group[group["probe"]]
        none = pd.DataFrame({"node": [], "links": [], "other": []}).astype("int64")
        if own.empty or probes.empty:
            return none
        ids, seen = own["node"].to_numpy(), probes["node"].to_numpy()
        linked = _unit(list(probes["vector"])) @ _unit(list(own["vector"])).T >= min_cosine
        linked &= seen[:, None] != ids[None, :]
        hit = linked.any(axis=1)
        if not hit.any():
            return none
        linked, seen = linked[hit], seen[hit]
        links = linked @ own["copies"].to_numpy().astype(np.float64)
        # Own vectors that share a probe get one name, so that one link per vector connects them all.
        name, met = np.arange(len(ids)), linked.any(axis=0)
        while True:
            low = np.where(linked, name, len(ids)).min(axis=1)
            new = np.minimum(name, np.where(linked, low[:, None], len(ids)).min(axis=0))
            if (new == name).all():
                break
            name = new
        return pd.DataFrame({
            "node": np.concatenate([seen, ids[met]]),
            "links": np.concatenate([links.astype(np.int64), np.zeros(met.sum(), np.int64)]),
            "other": np.concatenate([ids[low], ids[name[met]]]),
        })

    return run


def linked_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, pivots: int = 8,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine`` (above 0).

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest vec_id reachable by links,
    itself included) and ``kept`` (whether it is that one). Vectors that are
    null, zero, or hold null or non-finite values, and vectors with a null
    label or id, link with nothing; vectors of different length don't either.
    Ids are whole numbers and should be unique: vectors that share one also
    share their links. Other columns are ignored.

    Equal vectors are joined first and counted, so copies cost one comparison.
    Up to ``pivots`` vectors split the rest into cells; a cell is compared in
    blocks of bounded size, whatever share of the vectors it holds.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("embedding")
    )
    rows = write_table(rows.mapInArrow(_usable, "vec_id long, label string, vector binary"), table_path(spark, "llm_vectors"))
    usable = rows.where("vector is not null and label is not null and vec_id is not null")
    distinct = write_table(
        usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), table_path(spark, "llm_distinct_vectors")
    )
    found: dict[int, list[bytes]] = {}
    sizes = [r[0] for r in distinct.select(F.length("vector")).distinct().collect()]
    for size in sizes:
        some = distinct.where(F.length("vector") == size).orderBy(F.xxhash64("vector"), "node").limit(pivots)
        found[size] = [bytes(r["vector"]) for r in some.select("vector").collect()]
    reach = math.sqrt(2 - 2 * min_cosine)
    placed = distinct.select("node", "label", "vector").mapInArrow(
        _cells({size: _unit(v) for size, v in found.items()}, reach), "node long, label string, vector binary, cell int, home boolean"
    ).withColumn("size", F.length("vector"))
    placed = write_table(placed, table_path(spark, "llm_vector_cells"))
    key = ["label", "size", "cell"]
    blocks = placed.groupBy(key).agg(
        F.ceil(F.count_if("home") / BLOCK).cast("int").alias("own_blocks"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("probe_blocks")
    )
    dealt = placed.join(blocks, key).where("own_blocks > 0").withColumn("mix", F.xxhash64("node"))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own_block, probe_block = F.pmod("mix", F.col("own_blocks")).cast("int"), F.pmod("mix", F.col("probe_blocks")).cast("int")
    own = dealt.where("home").select(*key, "node", "vector", F.lit(False).alias("probe"), own_block.alias("i"), everywhere("probe_blocks").alias("j"))
    probes = dealt.select(*key, "node", "vector", F.lit(True).alias("probe"), everywhere("own_blocks").alias("i"), probe_block.alias("j"))
    copies = distinct.select("node", "copies")
    pairs = own.join(copies, "node").unionByName(probes.withColumn("copies", F.lit(1).cast("long")))
    links = write_table(
        pairs.groupBy(*key, "i", "j").applyInPandas(_compare(min_cosine), "node long, links long, other long"), table_path(spark, "llm_vector_links")
    )
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(links.select("node", "other")).withColumnRenamed("node", "part_node")
    groups = (
        distinct.join(counts, "node", "left").join(parts, F.col("node") == F.col("part_node"), "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    groups = write_table(groups, table_path(spark, "llm_vector_groups"))
    usable_key = F.when(F.col("vec_id").isNotNull(), F.col("vector"))
    out = rows.withColumn("vector", usable_key).join(groups, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
