"""Approximate percentiles stay within their rank tolerance (checked by brute force)."""

import bisect
import os

import pytest

from clvspark import jobs


def _within(values_sorted, value, p, tol):
    """Some position of ``value`` in the sorted values lies within tol*n of p*(n-1)."""
    n = len(values_sorted)
    first = bisect.bisect_left(values_sorted, value)
    last = bisect.bisect_right(values_sorted, value) - 1
    target = p * (n - 1)
    if first > last:
        return False
    nearest = min(max(target, first), last)
    return abs(nearest - target) <= tol * n


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_describe_quartiles(spark, sf_dir):
    lines = jobs._lines(spark, sf_dir)
    rows = {r["column"]: r for r in jobs.approx_describe_numeric(spark, sf_dir).collect()}
    exact = {r["column"]: r for r in jobs.describe_numeric_raw(spark, sf_dir).collect()}
    for column in ("quantity", "price", "customer_id"):
        values = sorted(
            float(r[0]) for r in lines.select(column).collect() if r[0] is not None and r[0] == r[0]
        )
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _within(values, rows[column][name], p, 0.01)
        for name in ("count", "mean", "std", "min", "max"):
            assert rows[column][name] == pytest.approx(exact[column][name], rel=1e-9)


def test_approx_outlier_fences(spark, sf_dir):
    from clvspark.operators.cleaning import predictive_base

    base = predictive_base(jobs._lines(spark, sf_dir))
    for r in jobs.approx_outlier_fences(spark, sf_dir).collect():
        values = sorted(float(v[0]) for v in base.select(r["column"]).collect())
        assert _within(values, r["lo"], 0.01, 0.001)
        assert _within(values, r["hi"], 0.99, 0.001)
        spread = r["hi"] - r["lo"]
        assert r["low"] == pytest.approx(r["lo"] - 1.5 * spread)
        assert r["up"] == pytest.approx(r["hi"] + 1.5 * spread)


def test_approx_segments_differ_only_near_edges(spark, sf_dir):
    exact = {r["customer_id"]: r for r in jobs.historical_clv(spark, sf_dir).collect()}
    approx = {r["customer_id"]: r for r in jobs.approx_historical_segments(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    values = sorted(r["cltv"] for r in exact.values() if r["cltv"] is not None)
    order = "DCBA"
    for cid, r in approx.items():
        assert r["cltv"] == exact[cid]["cltv"]
        if r["segment"] != exact[cid]["segment"]:
            # Only a customer between an exact and an approximate edge may move, by one segment.
            assert abs(order.index(r["segment"]) - order.index(exact[cid]["segment"])) == 1
            position = bisect.bisect_left(values, r["cltv"]) / (len(values) - 1)
            assert min(abs(position - q) for q in (0.25, 0.5, 0.75)) <= 0.02
