import datetime as dt

import pytest

from clvspark.operators import cleaning
from clvspark.operators.customers import customer_totals, lifetime_summary, repeat_rates
from clvspark.plans.historical import historical_clv
from clvspark.plans.predictive import clean_predictive


def test_single_filters(hand_lines):
    assert cleaning.drop_cancelled(hand_lines).count() == 16
    assert cleaning.cancelled_lines(hand_lines).count() == 2
    assert cleaning.positive_quantity(hand_lines).count() == 15
    assert cleaning.positive_price(hand_lines).count() == 17
    assert cleaning.drop_incomplete(hand_lines).count() == 15


def test_cancelled_and_kept_partition_the_input(hand_lines):
    kept = cleaning.drop_cancelled(hand_lines).count()
    gone = cleaning.cancelled_lines(hand_lines).count()
    assert kept + gone == hand_lines.count()


def test_lower_case_c_stays_and_null_invoice_stays(hand_lines):
    kept = {r["invoice"] for r in cleaning.drop_cancelled(hand_lines).collect()}
    assert "c1010" in kept and None in kept
    assert "10C12" not in kept and "C1011" not in kept


def test_paths(hand_lines):
    assert cleaning.clean_historical(hand_lines).count() == 11
    assert clean_predictive(hand_lines).count() == 10


def test_row_counts_match_filters(hand_lines):
    rows = {(r["path"], r["step_no"]): r["rows"] for r in cleaning.cleaning_row_counts(hand_lines).collect()}
    assert rows[("historical", 0)] == 18
    assert rows[("historical", 3)] == 11
    assert rows[("predictive", 4)] == 10
    for path in ("historical", "predictive"):
        counts = [rows[(path, k)] for k in sorted(k for p, k in rows if p == path)]
        assert counts == sorted(counts, reverse=True)


def test_customer_totals_and_rates(hand_lines):
    totals = customer_totals(cleaning.clean_historical(hand_lines))
    got = {r["customer_id"]: (r["total_transaction"], r["total_unit"], r["total_price"]) for r in totals.collect()}
    assert got == {1: (2, 5.0, 50.0), 2: (1, 10.0, 20.0), 3: (3, 11.0, 300.0), 4: (2, 9.0, 40.0), 5: (2, 21.0, 120.0)}
    rates = repeat_rates(totals).first()
    assert rates["customers"] == 5 and rates["repeat_rate"] == pytest.approx(0.8)
    assert rates["churn_rate"] == pytest.approx(0.2)


EXPECTED_HISTORICAL = {
    1: (2, 5, 50, 25, 0.4, 5, 10, 250, "C"),
    2: (1, 10, 20, 20, 0.2, 2, 4, 40, "D"),
    3: (3, 11, 300, 100, 0.6, 30, 60, 9000, "A"),
    4: (2, 9, 40, 20, 0.4, 4, 8, 160, "D"),
    5: (2, 21, 120, 60, 0.4, 12, 24, 1440, "B"),
}


def test_historical_clv_values(hand_lines, out_dir):
    table = historical_clv(hand_lines, output_dir=out_dir)
    rows = {r["customer_id"]: r for r in table.collect()}
    assert set(rows) == set(EXPECTED_HISTORICAL)
    for cid, expected in EXPECTED_HISTORICAL.items():
        r = rows[cid]
        got = (r["total_transaction"], r["total_unit"], r["total_price"], r["avg_order_value"],
               r["purchase_frequency"], r["profit_margin"], r["customer_value"], r["cltv"])
        assert got == pytest.approx(expected[:-1], rel=1e-9)
        assert r["segment"] == expected[-1]


def test_historical_identity(hand_lines, out_dir):
    # cltv = profit * total_price^2 / one-time buyers
    table = historical_clv(hand_lines, output_dir=out_dir).collect()
    one_time = sum(1 for r in table if r["total_transaction"] == 1)
    for r in table:
        assert r["cltv"] == pytest.approx(0.10 * r["total_price"] ** 2 / one_time, rel=1e-12)


def test_no_churn_gives_null_value_and_segment(spark, hand_lines, out_dir):
    repeaters = hand_lines.where("customer_id in (1, 3, 5)")
    rows = historical_clv(repeaters, output_dir=out_dir).collect()
    assert rows and all(r["cltv"] is None and r["segment"] is None for r in rows)


def test_lifetime_summary_uses_elapsed_days(hand_lines):
    summary = lifetime_summary(clean_predictive(hand_lines), dt.datetime(2011, 12, 11))
    got = {r["customer_id"]: (r["recency"], r["tenure"], r["frequency"], r["monetary"]) for r in summary.collect()}
    assert got.keys() == {1, 3, 5}
    assert got[1] == pytest.approx((14 / 7, 341 / 7, 2, 25))
    assert got[3] == pytest.approx((273 / 7, 284 / 7, 3, 100))
    assert got[5] == pytest.approx((91 / 7, 98 / 7, 2, 60))


def test_same_result_after_repartition(hand_lines, out_dir):
    a = sorted(tuple(r) for r in historical_clv(hand_lines, output_dir=out_dir).collect())
    b = sorted(tuple(r) for r in historical_clv(hand_lines.repartition(7), output_dir=out_dir).collect())
    assert a == b


def test_analysis_date_before_a_purchase_fails(hand_lines):
    summary = lifetime_summary(clean_predictive(hand_lines), dt.datetime(2011, 6, 1))
    with pytest.raises(Exception, match="precedes a purchase"):
        summary.collect()


def test_describe_empty_column(spark):
    from clvspark.operators.profiling import describe_numeric

    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "a double, b double")
    rows = {r["column"]: r for r in describe_numeric(df, ["a", "b"]).collect()}
    assert tuple(rows["a"])[1:] == (0, None, None, None, None, None, None, None)
    assert rows["b"]["count"] == 2 and rows["b"]["p50"] == 1.5 and rows["b"]["std"] == pytest.approx(0.5**0.5)
