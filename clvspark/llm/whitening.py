"""Whiten embeddings: rotate and stretch them so that all directions vary alike and independently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.spectrum import largest_components
from clvspark.llm.vectors import matrix, whole_vectors
from clvspark.workspace import table_path, write_table

_EXACT = 2**53  # whole numbers below it are exact as doubles


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact sums of products of entries i and j over all vectors of a task; entry -1 is always 1."""
    total = np.zeros((1, 1), object)
    for batch in batches:
        rows = matrix(batch.column(0).to_pylist())
        rows = np.column_stack([rows, np.ones(len(rows), np.int64)])
        exact = int(np.abs(rows).max(initial=0)) ** 2 * len(rows) < _EXACT
        numbers = rows.astype(np.float64 if exact else object)
        part = numbers.T @ numbers
        part = np.roll(part.astype(np.int64) if exact else part, 1, axis=(0, 1))
        size = max(len(total), len(part))
        total = np.pad(total, (0, size - len(total))) + np.pad(part, (0, size - len(part))).astype(object)
    i, j = np.indices(total.shape) - 1
    sums = pa.array([Decimal(int(v)) for v in total.ravel()], pa.decimal128(38, 0))
    yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), sums], ["i", "j", "total"])


def _spread(whiten: Callable[[np.ndarray], np.ndarray]):
    """Sums of products of whitened values i and j over all vectors of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whiten(batch.column(0).to_pylist())[0]
            total = values.T @ values
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (i.astype(np.int32), j.astype(np.int32), total)], ["i", "j", "total"])

    return run


def whitened_vectors(
    vectors: DataFrame, components: int = 16, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Project vectors on their principal components and divide by each component's spread.

    Entries are first multiplied by ``scale`` and rounded down. Each distinct
    vector then counts once for the means and the covariance, so copies don't
    pull the components. The covariance is exact, and so is its
    characteristic polynomial; components come by falling variance.

    Returns a row per input row and component: ``vec_id`` (type unchanged),
    ``component`` from 1, ``n`` distinct vectors, ``deviation`` (the squared
    distance of n times the vector from the vectors' sum, exact), the
    ``whitened`` value, ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the covariance of the whitened distinct
    vectors is from the identity matrix).

    Vectors that are null or hold null or non-finite entries are left out; a
    shorter vector counts as filled up with zeros. Rows that repeat an id are
    kept apart and other columns are ignored. Directions without variance give
    no component, so an empty table and equal vectors give no rows. Meant for
    up to some hundred dimensions: the work on the covariance grows with
    their third power and more.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors.select(F.col(id_col).alias("vec_id"), vector_col), vector_col, scale)
    rows = write_table(rows, table_path(spark, "llm_whole_vectors"))
    distinct = write_table(rows.select("vector").distinct(), table_path(spark, "llm_distinct_whole_vectors"))
    sums = distinct.mapInArrow(_scatter, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    size = max((r.i for r in sums), default=-1) + 1
    full = np.zeros((size + 1, size + 1), object)
    for i, j, total in sums:
        full[i + 1, j + 1] = int(total)
    n, sum_of = int(full[0, 0]), full[0, 1:]
    values, directions = largest_components(spark, n * full[1:, 1:] - np.outer(sum_of, sum_of), components)
    trace = n * int(np.trace(full[1:, 1:])) - int((sum_of * sum_of).sum()) if size else 0
    stretched = directions / [math.sqrt(v) for v in values]  # the eigenvalues are variances times n * n

    def whiten(stored: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        entries = matrix(stored, size)
        small = (n * int(np.abs(entries).max(initial=0)) + int(np.abs(sum_of).max(initial=0))) ** 2 * size < 2**63
        away = n * entries.astype(np.int64 if small else object) - sum_of.astype(np.int64 if small else object)
        return away.astype(np.float64) @ stretched, (away * away).sum(axis=1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(values) or not batch.num_rows:
                continue
            whitened, deviation = whiten(batch.column(1).to_pylist())
            deviation = pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0))
            at = pa.array(np.repeat(np.arange(batch.num_rows), len(values)))
            number = np.tile(np.arange(1, len(values) + 1, dtype=np.int32), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), pa.array(number), deviation.take(at), pa.array(whitened.ravel())], ["vec_id", "component", "deviation", "whitened"]
            )

    error = 0.0
    if values:
        spread = distinct.mapInArrow(_spread(whiten), "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
        error = spread.agg(F.max(F.abs(F.col("total") / n - (F.col("i") == F.col("j")).cast("double")))).first()[0]
    id_type = rows.schema["vec_id"].dataType.simpleString()
    out = rows.mapInArrow(project, f"vec_id {id_type}, component int, deviation decimal(38,0), whitened double")
    shares = F.array(*(F.lit(float(v / trace)) for v in values)) if values else F.lit(None).cast("array<double>")
    return out.select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"),
    )
