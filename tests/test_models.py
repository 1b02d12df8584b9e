import pytest
from pyspark.sql import functions as F

from clvspark.functions import bgnbd, gamma_gamma
from clvspark.functions.clv import discounted_value
from clvspark.models.records import PurchaseModel, SpendModel
from clvspark.plans.predictive import purchase_totals

R, ALPHA, A, B = 0.243, 4.414, 0.793, 2.426
P, Q, V = 6.25, 3.74, 15.44
SUMMARY = [(1, 14 / 7, 341 / 7, 2, 25.0), (3, 273 / 7, 284 / 7, 3, 100.0), (5, 91 / 7, 98 / 7, 2, 60.0)]
EXPECTED = {
    1: (-6.922321, 0.001526, 0.006020, 0.017453, -3.634354, 26.837270, 0.496791),
    3: (-12.845137, 0.059664, 0.234525, 0.673567, -7.083368, 91.740344, 65.471698),
    5: (-7.628531, 0.095231, 0.366971, 1.009468, -5.379359, 55.544619, 59.143460),
}


@pytest.fixture()
def summary(spark):
    return spark.createDataFrame(
        SUMMARY, "customer_id long, recency double, tenure double, frequency long, monetary double"
    )


def test_model_values(summary):
    x, tx, T, m = F.col("frequency"), F.col("recency"), F.col("tenure"), F.col("monetary")
    spend = gamma_gamma.expected_spend(P, Q, V, x, m)
    out = summary.select(
        "customer_id",
        bgnbd.log_likelihood(R, ALPHA, A, B, x, tx, T),
        bgnbd.expected_purchases(R, ALPHA, A, B, 1, x, tx, T),
        bgnbd.expected_purchases(R, ALPHA, A, B, 4, x, tx, T),
        bgnbd.expected_purchases(R, ALPHA, A, B, 12, x, tx, T),
        gamma_gamma.log_likelihood(P, Q, V, x, m),
        spend,
        discounted_value(spend, R, ALPHA, A, B, x, tx, T, 3, 0.01),
    ).collect()
    for row in out:
        assert tuple(row)[1:] == pytest.approx(EXPECTED[row[0]], abs=1e-6)


def test_purchase_count_probabilities(spark):
    probs = spark.range(1).select(
        *[bgnbd.purchase_count_probability(R, ALPHA, A, B, n, F.lit(39.0)) for n in range(7)]
    ).first()
    expected = [0.573786, 0.199395, 0.085430, 0.045860, 0.027671, 0.017965, 0.012269]
    assert list(probs) == pytest.approx(expected, abs=1e-6)


def test_probabilities_sum_to_one(spark):
    probs = spark.range(1).select(
        *[bgnbd.purchase_count_probability(R, ALPHA, A, B, n, F.lit(10.0)) for n in range(150)]
    ).first()
    assert sum(probs) == pytest.approx(1.0, abs=1e-9)


STRESS = [
    (39.0, 2, 30.43, 38.86, 1.22603),
    (13.0, 200, 52.0, 53.0, 36.87948),
    (52.0, 2000, 52.0, 52.0, 1398.84357),
    (52.0, 2, 0.0, 0.3, 7.58855),
    (520.0, 2, 0.0, 0.3, 20.75043),
]


def test_series_stress_cases(spark):
    df = spark.createDataFrame(STRESS, "h double, x long, tx double, T double, expect double")
    rows = df.select(
        "expect", bgnbd.expected_purchases(R, ALPHA, A, B, F.col("h"), F.col("x"), F.col("tx"), F.col("T")).alias("y")
    ).collect()
    for r in rows:
        assert r["y"] == pytest.approx(r["expect"], abs=1e-5)


def test_expected_purchases_laws(summary):
    model = PurchaseModel(R, ALPHA, A, B)
    rows = summary.select(*[model.expected_purchases(float(t)).alias(f"y{t}") for t in (0, 1, 4, 12, 52)]).collect()
    for r in rows:
        assert r["y0"] == 0.0
        assert r["y0"] < r["y1"] < r["y4"] < r["y12"] < r["y52"]


def test_limit_at_a_equal_one_is_continuous(summary):
    near = PurchaseModel(R, ALPHA, 1.0 + 1e-6, B).expected_purchases(12.0)
    at = PurchaseModel(R, ALPHA, 1.0, B).expected_purchases(12.0)
    for r in summary.select(near.alias("near"), at.alias("at")).collect():
        assert r["at"] == pytest.approx(r["near"], rel=1e-5)


def test_undiscounted_value_is_spend_times_purchases(summary):
    purchases, spend = PurchaseModel(R, ALPHA, A, B), SpendModel(P, Q, V)
    rows = summary.select(
        spend.discounted_value(purchases, 3, 0.0).alias("clv"),
        (spend.expected_spend() * purchases.expected_purchases(3 * 4.345)).alias("direct"),
    ).collect()
    for r in rows:
        assert r["clv"] == pytest.approx(r["direct"], rel=1e-12)


def test_spend_without_repeat_purchases_is_population_mean(spark):
    df = spark.createDataFrame([(0, None), (0, 12.0)], "frequency long, monetary double")
    rows = df.select(SpendModel(P, Q, V).expected_spend().alias("s")).collect()
    assert [r["s"] for r in rows] == pytest.approx([P * V / (Q - 1)] * 2)
    none = df.select(SpendModel(P, 0.9, V).expected_spend().alias("s")).collect()
    assert [r["s"] for r in none] == [None, None]


@pytest.mark.parametrize("a", [0.793, 1.0, 1.4])
def test_forecast_totals_equal_the_sum_over_customers(spark, a):
    model = PurchaseModel(r=0.243, alpha=4.414, a=a, b=2.426)
    rows = [(2, 3.0, 20.0)] * 50 + [(7, 11.0, 12.0), (900, 50.0, 51.0)]
    summary = spark.createDataFrame(rows, "frequency long, recency double, tenure double")
    totals = {r.horizon_weeks: r.expected_purchases for r in purchase_totals(summary, model, [1, 12, 52]).collect()}
    one_by_one = summary.agg(*(F.sum(model.expected_purchases(float(t))).alias(str(t)) for t in totals)).first()
    assert totals == pytest.approx({t: one_by_one[str(t)] for t in totals}, rel=1e-12)


def test_equal_histories_are_forecast_once(spark, monkeypatch):
    forecast = spark.sparkContext.accumulator(0)

    def counted(self, times, **columns):
        @F.udf("array<double>")
        def count(x):
            forecast.add(1)
            return [float(x)] * len(times)

        return count("frequency")

    monkeypatch.setattr(PurchaseModel, "expected_purchases_over_time", counted)
    summary = spark.createDataFrame([(2, 3.0, 20.0)] * 50 + [(7, 11.0, 12.0)], "frequency long, recency double, tenure double")
    assert {tuple(r) for r in purchase_totals(summary, PurchaseModel(1, 1, 1, 1), [1, 2]).collect()} == {(1, 107.0), (2, 107.0)}
    assert forecast.value == 2
