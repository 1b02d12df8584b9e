"""Outlier fences from the 1st and 99th percentiles, and capping at them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.operators.quantiles import approx_quantiles, exact_quantiles

LOW_P, HIGH_P = 0.01, 0.99


def column_quantiles(
    df: DataFrame, columns: list[str], method: str = "exact", accuracy: int = 10000
) -> dict[str, tuple[float | None, float | None]]:
    """1st and 99th percentiles of each column, exact or approximate."""
    if method == "exact":
        q = exact_quantiles(df, columns, [LOW_P, HIGH_P])
    elif method == "approx":
        q = approx_quantiles(df, columns, [LOW_P, HIGH_P], accuracy)
    else:
        raise ValueError(f"unknown method {method!r}")
    return {c: (q[c][0], q[c][1]) for c in columns}


def fences_from_quantiles(lo: float | None, hi: float | None, upper: str = "additive"):
    """Low and up fences from the percentiles.

    ``upper="additive"`` gives ``hi + 1.5 (hi - lo)``. ``upper="product"`` keeps
    the literal form ``hi * 1.5 (hi - lo)``, which is zero on a constant column
    and can fall below the median.
    """
    if lo is None or hi is None:
        return None, None
    spread = hi - lo
    low = lo - 1.5 * spread
    if upper == "additive":
        up = hi + 1.5 * spread
    elif upper == "product":
        up = hi * 1.5 * spread
    else:
        raise ValueError(f"unknown upper fence form {upper!r}")
    return low, up


def outlier_fences(
    df: DataFrame,
    columns: list[str],
    upper: str = "additive",
    method: str = "exact",
    accuracy: int = 10000,
) -> dict[str, dict[str, float | None]]:
    """``{column: {lo, hi, low, up}}`` for each column, from one percentile job."""
    q = column_quantiles(df, columns, method, accuracy)
    out = {}
    for c in columns:
        lo, hi = q[c]
        low, up = fences_from_quantiles(lo, hi, upper)
        out[c] = {"lo": lo, "hi": hi, "low": low, "up": up}
    return out


def fences_frame(spark, fences: dict[str, dict[str, float | None]], fields: list[str]) -> DataFrame:
    """One row per column with the chosen fence fields."""
    schema = ", ".join(["column string"] + [f"{f} double" for f in fields])
    rows = [tuple([c] + [fences[c][f] for f in fields]) for c in fences]
    return spark.createDataFrame(rows, schema)


def cap_upper(
    df: DataFrame, fences: dict[str, dict[str, float | None]], flag_suffix: str | None = None, lower: bool = False
) -> DataFrame:
    """Replace values above each column's up fence by the fence; drop no row.

    With ``lower`` values below the low fence become that fence as well.

    With ``flag_suffix`` a boolean column ``<column><suffix>`` marks replaced values.
    Nulls stay null (a ``least`` would turn them into the fence).
    """
    cols = {}
    for c, f in fences.items():
        up = f["up"]
        over = F.lit(False) if up is None else F.coalesce(F.col(c) > F.lit(up), F.lit(False))
        capped = F.when(over, F.lit(up))
        if lower and f["low"] is not None:
            under = F.coalesce(F.col(c) < F.lit(f["low"]), F.lit(False))
            capped, over = capped.when(under, F.lit(f["low"])), over | under
        if flag_suffix:
            cols[c + flag_suffix] = over
        cols[c] = capped.otherwise(F.col(c))
    return df.withColumns(cols)


def cap_report(df: DataFrame, fences: dict[str, dict[str, float | None]]) -> DataFrame:
    """Per column: up fence, values above it and the largest value, in one scan."""
    aggs = []
    for c, f in fences.items():
        up = f["up"]
        over = F.lit(False) if up is None else F.col(c) > F.lit(up)
        aggs += [F.count_if(over).alias(f"{c}__n"), F.max(c).alias(f"{c}__max")]
    row = df.agg(*aggs)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.lit(f["up"]).cast("double").alias("up"),
                        F.col(f"{c}__n").cast("bigint").alias("capped_rows"),
                        F.col(f"{c}__max").cast("double").alias("max_before"),
                    )
                    for c, f in fences.items()
                ]
            )
        )
    )
