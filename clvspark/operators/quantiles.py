"""Exact and approximate percentiles of one or more columns.

Exact percentiles use linear interpolation between order statistics: with
``n`` values sorted as ``v0..v(n-1)`` and ``h = p (n - 1)``, the percentile is
``v[floor h] + (h - floor h) (v[ceil h] - v[floor h])``.

The exact method starts from the count of every distinct value. The counts are
range-partitioned, the per-partition totals (a few numbers per partition) give
each partition's rank offset, and only the partitions holding a wanted rank
are scanned in order.
Spark's own ``percentile`` aggregate keeps every distinct value in a single
buffer in one task, which does not survive a column with one value per
customer at scale.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Stack the columns into (key, value) rows, dropping null and NaN."""
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("key"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        )
    )
    return stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))


class ValueCounts:
    """Counts of every distinct value of some columns, range-partitioned and cached.

    Call ``release()`` when done.
    """

    def __init__(self, df: DataFrame, columns: list[str]):
        self.columns = list(columns)
        n_parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        self._grouped = (
            _long_values(df, columns)
            .groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._ranged = (
            self._grouped.repartitionByRange(n_parts, "key", "value")
            .withColumn("part", F.spark_partition_id())
            .persist(StorageLevel.MEMORY_AND_DISK)
        )

    def quantiles(self, probs: list[float]) -> dict[str, list[float | None]]:
        return quantiles_from_counts(self._ranged, self.columns, probs)

    def moments(self) -> dict[str, dict[str, float | None]]:
        return moments_from_counts(self._ranged)

    def release(self) -> None:
        self._ranged.unpersist()
        self._grouped.unpersist()


def quantiles_from_counts(
    counts: DataFrame, columns: list[str], probs: list[float]
) -> dict[str, list[float | None]]:
    """Interpolated percentiles from range-partitioned (key, value, cnt, part) counts."""
    totals = counts.groupBy("key", "part").agg(F.sum("cnt").alias("cnt")).collect()
    offsets: dict[str, list[tuple[int, int, int]]] = {c: [] for c in columns}
    for row in sorted(totals, key=lambda r: (r["key"], r["part"])):
        parts = offsets[row["key"]]
        start = parts[-1][1] + parts[-1][2] if parts else 0
        parts.append((row["part"], start, int(row["cnt"])))

    wanted: dict[tuple[str, int], int] = {}
    ranks: dict[str, list[tuple[int, int, float]]] = {}
    for key in columns:
        parts = offsets[key]
        n = parts[-1][1] + parts[-1][2] if parts else 0
        ranks[key] = []
        if n == 0:
            continue
        for p in probs:
            h = p * (n - 1)
            lo, hi = math.floor(h), math.ceil(h)
            ranks[key].append((lo, hi, h - lo))
            for k in (lo, hi):
                for part, start, cnt in parts:
                    if start <= k < start + cnt:
                        wanted[(key, part)] = start
    picked: dict[tuple[str, int], float] = {}
    if wanted:
        cond = F.lit(False)
        offset = F.lit(None).cast("bigint")
        for (key, part), start in wanted.items():
            match = (F.col("key") == key) & (F.col("part") == part)
            cond = cond | match
            offset = F.when(match, F.lit(start)).otherwise(offset)
        w = Window.partitionBy("key", "part").orderBy("value").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ranked = (
            counts.where(cond)
            .withColumn("upto", F.sum("cnt").over(w) + offset)
            .withColumn("from", F.col("upto") - F.col("cnt"))
        )
        target = F.lit(False)
        for key, items in ranks.items():
            for lo, hi, _ in items:
                for k in (lo, hi):
                    target = target | (
                        (F.col("key") == key) & (F.col("from") <= k) & (F.col("upto") > k)
                    )
        for row in ranked.where(target).select("key", "value", "from", "upto").collect():
            for lo, hi, _ in ranks[row["key"]]:
                for k in (lo, hi):
                    if row["from"] <= k < row["upto"]:
                        picked[(row["key"], k)] = row["value"]
    result: dict[str, list[float | None]] = {}
    for key in columns:
        if not ranks[key]:
            result[key] = [None] * len(probs)
            continue
        values = []
        for lo, hi, frac in ranks[key]:
            v_lo, v_hi = picked[(key, lo)], picked[(key, hi)]
            values.append(v_lo + frac * (v_hi - v_lo))
        result[key] = values
    return result


def moments_from_counts(counts: DataFrame) -> dict[str, dict[str, float | None]]:
    """Count, mean, sample std, min and max per column from (key, value, cnt) counts.

    Two passes over the (small) table of distinct values: the mean first, then
    the squared deviations from it, which keeps the variance accurate.
    """
    first = {
        r["key"]: r
        for r in counts.groupBy("key")
        .agg(
            F.sum("cnt").alias("n"),
            F.sum(F.col("value") * F.col("cnt")).alias("total"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .collect()
    }
    means = {k: r["total"] / r["n"] for k, r in first.items()}
    mean_col = F.lit(None).cast("double")
    for key, mean in means.items():
        mean_col = F.when(F.col("key") == key, F.lit(mean)).otherwise(mean_col)
    squares = {
        r["key"]: r["ss"]
        for r in counts.groupBy("key")
        .agg(F.sum(F.col("cnt") * F.pow(F.col("value") - mean_col, 2)).alias("ss"))
        .collect()
    }
    out = {}
    for key, r in first.items():
        n = int(r["n"])
        std = math.sqrt(squares[key] / (n - 1)) if n >= 2 else None
        out[key] = {"count": n, "mean": means[key], "std": std, "min": r["min"], "max": r["max"]}
    return out


def exact_quantiles(
    df: DataFrame, columns: list[str], probs: list[float]
) -> dict[str, list[float | None]]:
    """Interpolated percentiles ``probs`` of each column, as driver-side floats.

    A column without values maps to a list of ``None``.
    """
    counts = ValueCounts(df, columns)
    try:
        return counts.quantiles(probs)
    finally:
        counts.release()


def selected_quantiles(df: DataFrame, column: str, probs: list[float], accuracy: int = 10000) -> list[float | None]:
    """The same values as ``exact_quantiles``, for a column with nearly as many distinct values as rows.

    A sketch first tells between which values each percentile must lie. Then
    only the values in these ranges are shuffled and ordered, about
    ``4 / accuracy`` of the rows per percentile; all between two ranges are
    only counted. ``df`` is read twice, so it should be cached or stored.
    """
    value = F.col(column).cast("double")
    rows = df.select(value.alias("value")).where(F.col("value").isNotNull() & ~F.isnan("value"))
    around = [min(max(p + side / accuracy, 0.0), 1.0) for p in probs for side in (-2, 2)]
    bounds = approx_quantiles(rows, ["value"], around, accuracy)["value"]
    if bounds[0] is None:
        return [None] * len(probs)
    ranges = sorted(zip(bounds[::2], bounds[1::2]))
    near, below = F.lit(False), F.lit(0)
    for low, high in ranges:
        near = near | F.col("value").between(low, high)
        below = below + (F.col("value") > high).cast("int")
    held = rows.select("value", near.alias("near"), below.alias("below")).groupBy(
        "near", "below", F.when(F.col("near"), F.col("value")).alias("own")
    ).agg(F.min("value").alias("least"), F.max("value").alias("most"), F.count(F.lit(1)).alias("cnt"))
    # All rows between two ranges stand at their least and greatest value, the neighbours of the ranges.
    ends = F.array(F.struct(F.col("least").alias("value"), F.lit(1).cast("long").alias("cnt")), F.struct(F.col("most").alias("value"), (F.col("cnt") - 1).alias("cnt")))
    counts = held.select(F.inline(ends)).where("cnt > 0")
    n_parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        counts.select(F.lit(column).alias("key"), "value", "cnt").repartitionByRange(n_parts, "value")
        .withColumn("part", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        return quantiles_from_counts(ranged, [column], probs)[column]
    finally:
        ranged.unpersist()


def approx_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10000
) -> dict[str, list[float | None]]:
    """Approximate percentiles with rank error at most ``n / accuracy``.

    Each value returned is a value of the column. One pass, bounded memory.
    """
    row = df.agg(
        *[
            F.percentile_approx(
                F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")),
                list(probs),
                accuracy,
            ).alias(c)
            for c in columns
        ]
    ).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in columns}
