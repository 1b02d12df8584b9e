"""Ranking, top-k and previews.

A full ranking of every customer never goes through one task: rows are
range-partitioned on the sort key, numbered inside each partition, and each
partition's offset comes from a count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_all(df: DataFrame, order: list[Column], out: str = "rank") -> DataFrame:
    """Add ``out`` = position 1..N in ``order``; ``order`` must be a total order.

    The result is checkpointed to the session's checkpoint folder.
    """
    spark = df.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sorted_df = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .persist()
    )
    counts = {
        r["_part"]: (r["n"], r["first"])
        for r in sorted_df.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first"))
        .collect()
    }
    # Rank offset and first row id of every partition, looked up by partition id.
    offsets, firsts, start = [], [], 0
    for part in range(n_parts):
        n, first = counts.get(part, (0, 0))
        offsets.append(F.lit(start).cast("bigint"))
        firsts.append(F.lit(first).cast("bigint"))
        start += n
    slot = F.col("_part") + F.lit(1)
    ranked = sorted_df.withColumn(
        out,
        (
            F.element_at(F.array(*offsets), slot)
            + F.col("_row")
            - F.element_at(F.array(*firsts), slot)
            + F.lit(1)
        ).cast("bigint"),
    ).drop("_part", "_row")
    # Materialise in the checkpoint folder so the sorted copy can be released.
    ranked = ranked.checkpoint(eager=True)
    sorted_df.unpersist()
    return ranked


def top_k(df: DataFrame, order: list[Column], k: int, out: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with their position.

    Planned as a distributed take-ordered: every task keeps its own best ``k``.
    The numbering then runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def bottom_k(
    df: DataFrame, order: list[Column], reverse: list[Column], k: int, out: str = "rank"
) -> DataFrame:
    """Last ``k`` rows of ``order`` with their positions N-k+1..N.

    ``reverse`` is the exact reverse of ``order``.
    """
    n = df.count()
    worst = df.orderBy(*reverse).limit(k)
    return worst.withColumn(
        out, (F.lit(n + 1) - F.row_number().over(Window.orderBy(*reverse))).cast("bigint")
    )


def preview_rows(df: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` rows ordered by every column ascending, nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(k)
