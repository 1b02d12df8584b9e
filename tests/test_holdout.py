"""Forecasts made before a date, judged by what came after it."""

import math

import pytest
from pyspark.sql import functions as F

from clvspark import jobs
from clvspark.models.records import PurchaseModel
from clvspark.plans.holdout import holdout_forecasts
from clvspark.sources.tables import read_invoice_lines


def test_later_lines_change_only_what_happened(spark, data_root):
    lines = read_invoice_lines(spark, f"{data_root}/sf0.01/invoice_lines.parquet")
    cut = jobs.HOLDOUT_START
    later = F.col("invoice_ts") >= F.lit(cut.isoformat(" ")).cast("timestamp_ntz")
    full = {r.customer_id: r for r in holdout_forecasts(lines, cut).collect()}
    none_later = {r.customer_id: r for r in holdout_forecasts(lines.where(~later), cut).collect()}
    assert full.keys() == none_later.keys() and len(full) > 100
    for customer, row in full.items():
        other = none_later[customer]
        assert tuple(row)[:4] == tuple(other)[:4] and row.predicted == pytest.approx(other.predicted, rel=1e-9)
        assert row.frequency > 1 and row.predicted >= 0 and other.actual == 0
    bought = (
        lines.where(later & ~F.col("invoice").contains("C") & (F.col("quantity") > 0) & (F.col("price") > 0)).dropna()
        .groupBy("customer_id").agg(F.countDistinct("invoice")).collect()
    )
    bought = dict(map(tuple, bought))
    assert {c: r.actual for c, r in full.items()} == {c: bought.get(c, 0) for c in full}


def test_probability_of_being_a_customer(spark):
    model = PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426)
    rows = [(0, 0.0, 30.0), (2, 10.0, 30.0), (2, 29.0, 30.0), (5_000, 10.0, 90.0), (5_000, 90.0, 90.0)]
    got = [r[0] for r in spark.createDataFrame(rows, "frequency long, recency double, tenure double").select(model.probability_alive()).collect()]
    by_formula = lambda x, tx, t: 1 / (1 + 0.793 / (2.426 + x - 1) * ((4.414 + t) / (4.414 + tx)) ** (0.243 + x))
    assert got[:3] == [1.0, pytest.approx(by_formula(2, 10, 30)), pytest.approx(by_formula(2, 29, 30))]
    assert got[1] < got[2] and 0 <= got[3] < 1e-9 and 0.99 < got[4] <= 1 and not any(map(math.isnan, got))


def test_churn_risk_keeps_the_summary(spark, data_root):
    folder = f"{data_root}/sf0.01"
    risk = jobs.churn_risk(spark, folder)
    assert all(0 <= r.probability_alive <= 1 for r in risk.collect())
    summary = jobs.lifetime_summary(spark, folder)
    assert risk.drop("probability_alive").exceptAll(summary).count() == 0 and risk.count() == summary.count()


def test_backtest_counts_every_customer_under_both_methods(spark, data_root):
    rows = jobs.clv_backtest(spark, f"{data_root}/sf0.01").collect()
    totals = {}
    for r in rows:
        held = totals.setdefault(r.method, [0, 0, 0.0])
        held[0] += r.customers
        held[1] += r.buyers
        held[2] += r.revenue
        assert (r.expected_revenue is None) == (r.method == "historical" or r.segment is None)
    assert totals["historical"] == pytest.approx(totals["predictive"]) and totals["historical"][1] > 0
    assert {r.segment for r in rows if r.method == "predictive"} == {"A", "B", "C", "D", None}
