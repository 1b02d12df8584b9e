import random

import pytest
from pyspark.sql import functions as F

from clvspark.operators.ranking import bottom_k, preview_rows, rank_all, top_k
from clvspark.operators.segments import quantile_segments
from clvspark.operators.validation import validate_summaries


@pytest.fixture()
def scores(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, 1.0, 2.5, rng.random() * 100])) for i in range(3000)]
    return spark.createDataFrame(rows, "customer_id long, cltv double").repartition(13)


def _order():
    return [F.col("cltv").desc_nulls_last(), F.col("customer_id").asc()]


def _brute(rows):
    return sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))


def test_rank_all_matches_a_full_sort(scores):
    expected = _brute([tuple(r) for r in scores.collect()])
    ranked = {r["customer_id"]: r["rank"] for r in rank_all(scores, _order()).collect()}
    assert [ranked[cid] for cid, _ in expected] == list(range(1, len(expected) + 1))


def test_top_and_bottom(scores):
    expected = _brute([tuple(r) for r in scores.collect()])
    top = [(r["customer_id"], r["rank"]) for r in top_k(scores, _order(), 5).orderBy("rank").collect()]
    assert top == [(cid, i + 1) for i, (cid, _) in enumerate(expected[:5])]
    reverse = [F.col("cltv").asc_nulls_first(), F.col("customer_id").desc()]
    bottom = sorted((r["rank"], r["customer_id"]) for r in bottom_k(scores, _order(), reverse, 5).collect())
    n = len(expected)
    assert bottom == [(n - 4 + i, cid) for i, (cid, _) in enumerate(expected[-5:])]


def test_preview_orders_nulls_first(hand_lines):
    rows = preview_rows(hand_lines).collect()
    assert len(rows) == 5 and rows[0]["invoice"] is None


def test_approx_segments_keep_order(spark, scores):
    df = scores.where(F.col("cltv").isNotNull()).withColumn("cltv", F.col("cltv") + F.col("customer_id") * 1e-6)
    seg = quantile_segments(df, "cltv", method="approx").collect()
    bounds = {}
    for r in seg:
        lo, hi = bounds.get(r["segment"], (float("inf"), float("-inf")))
        bounds[r["segment"]] = (min(lo, r["cltv"]), max(hi, r["cltv"]))
    labels = [s for s in "DCBA" if s in bounds]
    for low, high in zip(labels, labels[1:]):
        assert bounds[low][1] < bounds[high][0]


# Made-up partner summary rows, one per rule, for the tests.
SUMMARY_ROWS = [
    (1, 2, 3.0, 10.0, 20.0, None),
    (2, 0, 0.0, 10.0, None, None),
    (3, 0, 0.0, 10.0, 0.0, None),
    (4, None, 1.0, 10.0, 5.0, "missing_value"),
    (5, 1, float("nan"), 10.0, 5.0, "missing_value"),
    (6, -1, 1.0, 10.0, 5.0, "bad_frequency"),
    (7, 1, 1.0, 0.0, 5.0, "bad_tenure"),
    (8, 1, 11.0, 10.0, 5.0, "bad_recency"),
    (9, 0, 2.0, 10.0, 0.0, "bad_recency"),
    (10, 1, -1.0, 10.0, 5.0, "bad_recency"),
    (11, 2, 3.0, 10.0, None, "bad_monetary"),
    (12, 2, 3.0, 10.0, 0.0, "bad_monetary"),
    (13, 0, 0.0, 10.0, -3.0, "bad_monetary"),
    (14, 1, 1.0, None, 5.0, "missing_value"),
]


def test_summary_rules(spark):
    df = spark.createDataFrame(
        [r[:5] for r in SUMMARY_ROWS], "customer_id long, frequency long, recency double, tenure double, monetary double"
    )
    got = {r["customer_id"]: (r["valid"], r["reason"]) for r in validate_summaries(df).collect()}
    for cid, *_, reason in SUMMARY_ROWS:
        assert got[cid] == (reason is None, reason)


def test_partner_scores_without_population_mean(spark, out_dir):
    from clvspark.models.records import PurchaseModel, SpendModel
    from clvspark.plans.partner import clv_given_summaries

    # Made-up partner summaries: one-time buyers (frequency 0) and repeat buyers.
    rows = [(i, 0, 0.0, 5.0 + i, None) for i in range(4)] + [
        (10 + i, 1 + i % 3, 2.0 + i, 20.0 + i, 10.0 + 3 * i) for i in range(8)
    ]
    df = spark.createDataFrame(rows, "customer_id long, frequency long, recency double, tenure double, monetary double")
    table = clv_given_summaries(
        df,
        purchase_model=PurchaseModel(0.243, 4.414, 0.793, 2.426),
        spend_model=SpendModel(6.25, 0.9, 15.44),
        output_dir=out_dir,
    ).collect()
    assert len(table) == 12
    for r in table:
        if r["customer_id"] < 10:
            assert r["expected_average_profit"] is None and r["clv"] is None and r["segment"] is None
            assert r["expected_purc_1_week"] > 0
        else:
            assert r["clv"] > 0 and r["segment"] in "ABCD"
