"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.workspace import table_path, write_table


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return (
        both.where("b > a").join(least.withColumnRenamed("a", "k"), F.col("a") == F.col("k"))
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = (
        down.join(least.withColumnRenamed("a", "k"), F.col("a") == F.col("k"))
        .where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    )
    return moved.union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the links ``(a, b)`` with the smallest node it reaches.

    Returns ``node, component``, one row per node that has a link to another
    node. Self links and links with a null end are ignored; no links give no
    rows. Alternating star contraction needs a logarithmic number of rounds.
    Each round is written to the shared folder, so a lost executor costs at
    most one round, and joins on a hub node stay splittable.
    """
    spark = edges.sparkSession
    current = edges.toDF("a", "b").where("a <> b").distinct()
    current = write_table(current, table_path(spark, "llm_links"))
    before = None
    while True:
        wide = write_table(_large_star(current).distinct(), table_path(spark, "llm_links"))
        current = write_table(_small_star(wide).distinct(), table_path(spark, "llm_links"))
        state = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            break
        before = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct()
    )
