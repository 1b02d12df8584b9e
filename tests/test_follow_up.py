"""Retention, migration, repeat purchases and two-sided caps on hand-sized lines with known answers."""

import pytest

from clvspark import jobs
from clvspark.operators.cleaning import clean_historical
from clvspark.operators.customers import customer_cohorts
from clvspark.operators.outliers import cap_upper
from clvspark.workspace import read_latest, table_path, write_table


def test_cohorts(spark, hand_lines):
    got = {(r.cohort_month, r.months_since): (r.customers, r.active, r.retention, r.revenue) for r in customer_cohorts(clean_historical(hand_lines)).collect()}
    # Customer 1 buys in January only; 2 in February; 3 in March, June and November; 4 in April and May; 5 in September and December.
    assert got == {
        ("2011-01", 0): (1, 1, 1.0, 50.0), ("2011-02", 0): (1, 1, 1.0, 20.0),
        ("2011-03", 0): (1, 1, 1.0, 100.0), ("2011-03", 3): (1, 1, 1.0, 50.0), ("2011-03", 8): (1, 1, 1.0, 150.0),
        ("2011-04", 0): (1, 1, 1.0, 40.0), ("2011-04", 1): (1, 1, 1.0, 0.0),
        ("2011-09", 0): (1, 1, 1.0, 80.0), ("2011-09", 3): (1, 1, 1.0, 40.0),
    }


def test_caps_at_both_ends_mirror(spark):
    rows = spark.createDataFrame([(-500.0,), (-2.0,), (None,), (3.0,), (900.0,)], "x double")
    out = cap_upper(rows, {"x": {"low": -10.0, "up": 10.0}}, flag_suffix="_capped", lower=True).collect()
    assert [(r.x, r.x_capped) for r in out] == [(-10.0, True), (-2.0, False), (None, False), (3.0, False), (10.0, True)]


def test_repeat_purchases_agree_with_the_lifetime_summary(spark, data_root):
    folder = f"{data_root}/sf0.001"
    repeat = {r.customer_id: r for r in jobs.repeat_purchase_summary(spark, folder).collect()}
    summary = jobs.lifetime_summary(spark, folder).collect()
    assert {c for c, r in repeat.items() if r.frequency > 0} == {r.customer_id for r in summary}
    for r in summary:
        other = repeat[r.customer_id]
        assert (other.frequency, other.recency, other.tenure) == (r.frequency - 1, r.recency, r.tenure)
        assert other.monetary == pytest.approx(r.monetary)
    assert all(r.recency == 0 for r in repeat.values() if r.frequency == 0)


def test_migration_counts_every_customer_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = jobs.segment_migration(spark, folder).collect()
    assert sum(r.customers for r in rows) == jobs.customer_count(spark, folder).first()[0]
    before = jobs.historical_clv(spark, folder).count()
    assert 0 < sum(r.customers for r in rows if r.segment_before) < before


def test_positive_filters_reach_the_scan(spark, data_root):
    plan = jobs.positive_quantity(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(quantity,0.0)" in plan


def test_latest_run_may_be_empty(spark, out_dir):
    rows = spark.range(3)
    write_table(rows, table_path(spark, "runs", out_dir))
    assert read_latest(spark, "runs", out_dir).count() == 3
    write_table(rows.limit(0), table_path(spark, "runs", out_dir))
    assert read_latest(spark, "runs", out_dir).count() == 0
    with pytest.raises(FileNotFoundError):
        read_latest(spark, "none", out_dir)


def test_shop_workbooks_to_customer_values(spark, data_root):
    values = jobs.workbook_clv(spark, f"{data_root}/sf0.01").collect()
    assert len({r.customer_id for r in values}) == len(values) > 100
    for r in values:
        assert (r.clv is None) == (r.predictive_segment is None) == (r.total_transaction < 2)
        assert r.historical_segment in set("ABCD")
