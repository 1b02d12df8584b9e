"""Quartile segments and per-segment summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.operators.quantiles import approx_quantiles, selected_quantiles

LABELS = ("D", "C", "B", "A")  # lowest quartile first


def quartile_edges(df: DataFrame, value: str, method: str = "exact", accuracy: int = 10000):
    """Edges at percentiles 0, 0.25, 0.5, 0.75 and 1 of the non-null values."""
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    if method == "exact":
        return selected_quantiles(df, value, probs)
    if method == "approx":
        return approx_quantiles(df, [value], probs, accuracy)[value]
    raise ValueError(f"unknown method {method!r}")


def label_by_edges(value: str, edges, labels=LABELS):
    """``labels[0]`` up to the first inner edge, and so on; null stays null."""
    col = F.col(value)
    expr = F.when(col.isNull() | F.isnan(col), F.lit(None).cast("string"))
    for edge, label in zip(edges[1:-1], labels[:-1]):
        expr = expr.when(col <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def quantile_segments(
    df: DataFrame,
    value: str,
    out: str = "segment",
    method: str = "exact",
    accuracy: int = 10000,
    strict: bool = True,
) -> DataFrame:
    """Label rows by the quartile of ``value``: A highest, D lowest.

    Bins are right-closed and the lowest includes the minimum, so ties share a
    bin. With ``strict`` (exact edges), repeated edges raise ``ValueError``, as
    quartiles are then not defined. Approximate edges are not checked for
    repeats; equal edges simply leave a segment empty.
    """
    edges = quartile_edges(df, value, method, accuracy)
    if edges[0] is None:
        return df.withColumn(out, F.lit(None).cast("string"))
    if strict and method == "exact" and len(set(edges)) < len(edges):
        raise ValueError(f"repeated quartile edges for {value}: {edges}")
    return df.withColumn(out, label_by_edges(value, edges))


def segment_report(df: DataFrame, measures: list[str], segment: str = "segment") -> DataFrame:
    """Per non-null segment: row count and the mean and sum of every measure."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("customers")]
    for m in measures:
        aggs.append(F.avg(F.col(m).cast("double")).alias(f"{m}_mean"))
        aggs.append(F.sum(F.col(m).cast("double")).alias(f"{m}_sum"))
    return df.where(F.col(segment).isNotNull()).groupBy(segment).agg(*aggs)


def segment_crosstab(
    left: DataFrame, right: DataFrame, key: str, left_segment: str, right_segment: str
) -> DataFrame:
    """Customers per (left segment, right segment) pair over a full outer match.

    A customer present on one side only has a null segment on the other.
    """
    joined = left.select(key, F.col("segment").alias(left_segment)).join(
        right.select(key, F.col("segment").alias(right_segment)), key, "full_outer"
    )
    return joined.groupBy(left_segment, right_segment).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )
