"""Partition layout helpers for CPU-heavy stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def parallel(df: DataFrame, *columns: str) -> DataFrame:
    """Deal the rows out over ``spark.sql.shuffle.partitions`` partitions.

    That setting is sized for the data. An explicit count is kept by adaptive
    execution, so a small table with costly rows isn't coalesced into one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
