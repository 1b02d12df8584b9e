"""Column profiles: missing values and descriptive statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.functions.predicates import is_missing
from clvspark.operators.quantiles import ValueCounts

DESCRIBE_SCHEMA = (
    "column string, count bigint, mean double, std double, min double, "
    "p25 double, p50 double, p75 double, max double"
)


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: rows where the value is null (or NaN for doubles)."""
    counts = df.agg(
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column"), F.col(f"c{i}").cast("bigint").alias("nulls")
                    )
                    for i, f in enumerate(df.schema.fields)
                ]
            )
        )
    )


def describe_numeric(df: DataFrame, columns: list[str], quartiles: str = "exact", accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column.

    NaN counts as missing. With exact quartiles the data is scanned once: the
    per-value counts that give the percentiles also give the moments. With
    approximate quartiles one aggregate gives everything.
    """
    probs = [0.25, 0.5, 0.75]
    if quartiles == "exact":
        counts = ValueCounts(df, columns)
        try:
            stats = counts.moments()
            q = counts.quantiles(probs)
        finally:
            counts.release()
    else:
        clean = df.select(
            *[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in columns]
        )
        aggs = []
        for c in columns:
            aggs += [
                F.count(c).alias(f"{c}__count"),
                F.avg(c).alias(f"{c}__mean"),
                F.stddev_samp(c).alias(f"{c}__std"),
                F.min(c).alias(f"{c}__min"),
                F.max(c).alias(f"{c}__max"),
                F.percentile_approx(c, probs, accuracy).alias(f"{c}__q"),
            ]
        row = clean.agg(*aggs).first()
        stats, q = {}, {}
        for c in columns:
            n = int(row[f"{c}__count"])
            stats[c] = {
                "count": n,
                "mean": row[f"{c}__mean"],
                "std": row[f"{c}__std"] if n >= 2 else None,
                "min": row[f"{c}__min"],
                "max": row[f"{c}__max"],
            }
            q[c] = list(row[f"{c}__q"]) if row[f"{c}__q"] is not None else [None] * len(probs)
    rows = []
    for c in columns:
        st = stats.get(c, {"count": 0, "mean": None, "std": None, "min": None, "max": None})
        rows.append((c, st["count"], st["mean"], st["std"], st["min"], *q[c], st["max"]))
    return df.sparkSession.createDataFrame(rows, DESCRIBE_SCHEMA)
