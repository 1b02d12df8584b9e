"""Penalised maximum-likelihood fits of the BG/NBD and Gamma-Gamma models.

The customer summary is first collapsed to its distinct input tuples with a
weight (an exact, lossless reduction: summaries at scale repeat the same
whole-day times and counts many times). That weighted table is cached and each
Newton step runs one aggregate over it: the weighted sums of the per-customer
log-likelihood terms and of their analytic first and second derivatives.
Fifteen numbers reach the driver per step.

The log-gamma terms of either likelihood depend on the purchase count alone.
They are summed over the histogram of distinct counts, which is collected once
per fit; its size is bounded by the largest purchase count, not by the number
of customers. Their derivatives are taken by central differences on the
driver, where they cost no Spark job.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.functions import bgnbd, gamma_gamma
from clvspark.functions.special import log_gamma_array
from clvspark.models.newton import finite_differences, minimise
from clvspark.models.records import PurchaseModel, SpendModel
from clvspark.operators.partitioning import parallel


def _count_histogram(weighted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct purchase counts and their total weights."""
    rows = weighted.groupBy("x").agg(F.sum("w").alias("w")).collect()
    xs = np.array([r["x"] for r in rows], dtype=float)
    ws = np.array([r["w"] for r in rows], dtype=float)
    return xs, ws


def _distributed_terms(weighted: DataFrame, names: list[str], terms):
    """Return ``evaluate(params) -> (value, gradient, Hessian)`` of the weighted sums.

    ``terms(point)`` builds the per-row value/derivative columns from a struct
    column holding the parameters; the expressions are built once and each call
    only ships the parameters, as one JSON literal that Spark folds.
    """
    n = len(names)
    point = F.col("pt")
    cols = terms(*[point[name] for name in names])
    sums = [F.sum(F.col("w") * c).alias(f"s{i}") for i, c in enumerate(cols)]
    point_type = "struct<" + ",".join(f"{name}:double" for name in names) + ">"

    def evaluate(params: np.ndarray):
        literal = F.from_json(F.lit(json.dumps(dict(zip(names, map(float, params))))), point_type)
        row = weighted.select("*", literal.alias("pt")).agg(*sums).first()
        values = [row[f"s{i}"] for i in range(len(cols))]
        if any(v is None or not math.isfinite(v) for v in values):
            return math.inf, np.zeros(n), np.eye(n)
        grad = np.array(values[1 : 1 + n])
        hess = np.zeros((n, n))
        k = 1 + n
        for i in range(n):
            for j in range(i, n):
                hess[i, j] = hess[j, i] = values[k]
                k += 1
        return values[0], grad, hess

    return evaluate


def _log_space(value: float, grad: np.ndarray, hess: np.ndarray, params: np.ndarray):
    """Derivatives in natural parameters -> derivatives in their logarithms."""
    g = params * grad
    h = np.outer(params, params) * hess + np.diag(g)
    return value, g, h


def _objective(time_terms, count_value, total: float, penalizer: float):
    """``-(time terms + count terms) / total + penalizer * sum(params^2)`` over log-params."""

    def evaluate(theta: np.ndarray):
        params = np.exp(theta)
        tv, tg, th = _log_space(*time_terms(params), params)
        if not math.isfinite(tv):
            return math.inf, tg, th
        cv, cg, ch = finite_differences(count_value, theta)
        pen = penalizer * float(np.sum(params**2))
        value = -(tv + cv) / total + pen
        grad = -(tg + cg) / total + 2.0 * penalizer * params**2
        hess = -(th + ch) / total + np.diag(4.0 * penalizer * params**2)
        return value, grad, hess

    return evaluate


def fit_bgnbd(
    summary: DataFrame,
    penalizer: float = 0.001,
    frequency: str = "frequency",
    recency: str = "recency",
    tenure: str = "tenure",
    start=(0.3, 0.3, 0.3, 0.3),
) -> PurchaseModel:
    """Fit ``(r, alpha, a, b)`` by minimising ``-mean(ln L) + penalizer * sum(theta^2)``.

    Times are divided by the largest tenure ``s`` for the fit and ``alpha`` is
    scaled back by ``s``, so the penalty acts on the scaled parameters. Input
    rows need an integer ``frequency >= 0`` and ``0 <= recency <= tenure``.
    """
    stats = summary.agg(F.max(tenure).alias("s"), F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        raise ValueError("cannot fit a model to an empty summary")
    s = float(stats["s"]) if stats["s"] and stats["s"] > 0 else 1.0
    weighted = (
        summary.groupBy(
            F.col(frequency).cast("double").alias("x"),
            (F.col(recency) / F.lit(s)).alias("tx"),
            (F.col(tenure) / F.lit(s)).alias("T"),
        )
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .transform(parallel)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        total = float(stats["n"])
        xs, ws = _count_histogram(weighted)
        time_terms = _distributed_terms(
            weighted,
            ["r", "alpha", "a", "b"],
            lambda r, al, a, b: bgnbd.time_part_derivatives(r, al, a, b, F.col("x"), F.col("tx"), F.col("T")),
        )

        def count_value(theta):
            r, _, a, b = np.exp(theta)
            per_count = log_gamma_array(r + xs) + log_gamma_array(b + xs) - log_gamma_array(a + b + xs)
            return float(np.dot(ws, per_count)) + total * (
                -math.lgamma(r) - math.lgamma(b) + math.lgamma(a + b)
            )

        res = minimise(
            _objective(time_terms, count_value, total, penalizer),
            np.log(np.asarray(start, dtype=float)),
        )
    finally:
        weighted.unpersist()
    r, al, a, b = (float(math.exp(t)) for t in res.theta)
    return PurchaseModel(
        r=r,
        alpha=al * s,
        a=a,
        b=b,
        objective=res.value,
        iterations=res.iterations,
        converged=res.converged,
        at_bound=res.at_bound,
    )


def fit_gamma_gamma(
    summary: DataFrame,
    penalizer: float = 0.01,
    frequency: str = "frequency",
    monetary: str = "monetary",
    start=(1.0, 1.0, 1.0),
) -> SpendModel:
    """Fit ``(p, q, v)`` by minimising ``-mean(ln L) + penalizer * sum(theta^2)``.

    Input rows need ``frequency > 0`` and ``monetary > 0``.
    """
    weighted = (
        summary.groupBy(
            F.col(frequency).cast("double").alias("x"), F.col(monetary).cast("double").alias("m")
        )
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .transform(parallel)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        xs, ws = _count_histogram(weighted)
        total = float(ws.sum())
        if not total:
            raise ValueError("cannot fit a model to an empty summary")
        time_terms = _distributed_terms(
            weighted,
            ["p", "q", "v"],
            lambda p, q, v: gamma_gamma.value_part_derivatives(p, q, v, F.col("x"), F.col("m")),
        )

        def count_value(theta):
            p, q, _ = np.exp(theta)
            per_count = log_gamma_array(p * xs + q) - log_gamma_array(p * xs)
            return float(np.dot(ws, per_count)) - total * math.lgamma(q)

        res = minimise(
            _objective(time_terms, count_value, total, penalizer),
            np.log(np.asarray(start, dtype=float)),
        )
    finally:
        weighted.unpersist()
    p, q, v = (float(math.exp(t)) for t in res.theta)
    return SpendModel(
        p=p,
        q=q,
        v=v,
        objective=res.value,
        iterations=res.iterations,
        converged=res.converged,
        at_bound=res.at_bound,
    )


def fit_both(
    purchases_summary: DataFrame,
    spend_summary: DataFrame,
    purchase_penalizer: float = 0.001,
    spend_penalizer: float = 0.01,
) -> tuple[PurchaseModel, SpendModel]:
    """Fit the purchase and the spend model at the same time.

    The fits share no data, so their Newton steps are submitted from two
    driver threads and their small jobs interleave on the cluster.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        purchases = pool.submit(fit_bgnbd, purchases_summary, purchase_penalizer)
        spend = pool.submit(fit_gamma_gamma, spend_summary, spend_penalizer)
        return purchases.result(), spend.result()
