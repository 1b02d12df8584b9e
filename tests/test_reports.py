"""Laws of the segment reports over the fitted and formula-based tables."""

import os

import pytest

from clvspark import jobs


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _check(table, report, value):
    rows = table.collect()
    segmented = [r for r in rows if r["segment"] is not None]
    by_segment = {r["segment"]: r for r in report.collect()}
    assert sum(r["customers"] for r in by_segment.values()) == len(segmented)
    for segment, r in by_segment.items():
        members = [m[value] for m in segmented if m["segment"] == segment]
        assert r["customers"] == len(members)
        assert r[f"{value}_sum"] == pytest.approx(sum(members), rel=1e-9)
    ranges = {s: (min(m[value] for m in segmented if m["segment"] == s), max(m[value] for m in segmented if m["segment"] == s)) for s in by_segment}
    order = [s for s in "DCBA" if s in ranges]
    for low, high in zip(order, order[1:]):
        assert ranges[low][1] < ranges[high][0]


def test_historical_report_laws(spark, sf_dir):
    _check(jobs.historical_clv(spark, sf_dir), jobs.historical_clv_segment_report(spark, sf_dir), "cltv")


def test_predictive_report_laws(spark, sf_dir):
    table = jobs.predictive_clv(spark, sf_dir)
    summary = jobs.lifetime_summary(spark, sf_dir)
    assert sorted(r["customer_id"] for r in table.collect()) == sorted(r["customer_id"] for r in summary.collect())
    for r in table.collect():
        assert 0 <= r["expected_purc_1_week"] <= r["expected_purc_1_month"] <= r["expected_purc_3_month"]
    _check(table, jobs.predictive_clv_segment_report(spark, sf_dir), "clv")
