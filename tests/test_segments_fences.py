import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvspark.operators import quantiles
from clvspark.operators.outliers import cap_upper, outlier_fences
from clvspark.operators.quantiles import exact_quantiles, selected_quantiles
from clvspark.operators.segments import quantile_segments


def _segments(spark, values):
    df = spark.createDataFrame(
        [(i, None if v is None else float(v)) for i, v in enumerate(values)], "id long, v double"
    )
    return [r["segment"] for r in quantile_segments(df, "v").orderBy("id").collect()]


def test_quartiles_not_row_counts(spark):
    assert _segments(spark, [1, 2, 3, 4, 5, 6]) == list("DDCBAA")


def test_ties_share_a_bin(spark):
    assert _segments(spark, [1, 2, 2, 2, 3, 4, 5, 6]) == list("DDDDBBAA")


def test_null_stays_null(spark):
    assert _segments(spark, [1, 2, 3, 4, None]) == ["D", "C", "B", "A", None]


def test_repeated_edges_fail(spark):
    with pytest.raises(ValueError):
        _segments(spark, [1, 1, 1, 1, 2])


def _fences(spark, values, upper="additive"):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return outlier_fences(df, ["x"], upper=upper)["x"]


def test_fences(spark):
    values = list(range(1, 101)) + [1000]
    f = _fences(spark, values)
    assert (f["lo"], f["hi"], f["low"], f["up"]) == pytest.approx((2, 100, -145, 247))
    assert _fences(spark, values, "product")["up"] == pytest.approx(14700)


def test_product_fence_can_fall_below_the_median(spark):
    values = [0.1] * 50 + [0.5] * 51
    assert _fences(spark, values)["up"] == pytest.approx(1.1)
    assert _fences(spark, values, "product")["up"] == pytest.approx(0.3)


def test_constant_column(spark):
    assert _fences(spark, [5] * 10)["up"] == pytest.approx(5)
    assert _fences(spark, [5] * 10, "product")["up"] == pytest.approx(0)


def test_cap_keeps_nulls_and_rows(spark):
    df = spark.createDataFrame([(1.0,), (None,), (300.0,)], "x double")
    capped = cap_upper(df, {"x": {"up": 100.0}}, flag_suffix="_capped").collect()
    assert [(r["x"], r["x_capped"]) for r in capped] == [(1.0, False), (None, False), (100.0, True)]


def test_exact_quantiles_match_numpy_across_partitions(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal(1.0, 1.5, 5000), 2)
    values[::13] = 3.0  # many repeats of one value
    df = spark.createDataFrame([(float(v), float(-v)) for v in values], "a double, b double").repartition(11)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs)
    assert got["a"] == pytest.approx(list(np.quantile(values, probs)), rel=1e-12)
    assert got["b"] == pytest.approx(list(np.quantile(-values, probs)), rel=1e-12)


def test_moments_of_distributed_counts(spark):
    from clvspark.operators.quantiles import ValueCounts

    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 7, 7, 7, 10]], "a double")
    counts = ValueCounts(df, ["a"])
    try:
        m = counts.moments()["a"]
    finally:
        counts.release()
    assert (m["count"], m["min"], m["max"]) == (8, 1.0, 10.0)
    assert m["mean"] == pytest.approx(39 / 8)
    assert m["std"] == pytest.approx(statistics.stdev([1, 2, 2, 3, 7, 7, 7, 10]), rel=1e-12)


def test_exact_quantiles_ignore_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "a double")
    assert exact_quantiles(df, ["a"], [0.5])["a"] == [2.0]
    empty = df.where(F.col("a") > 10)
    assert exact_quantiles(empty, ["a"], [0.5])["a"] == [None]


@pytest.mark.parametrize("rows, accuracy", [(1, 10_000), (6, 10_000), (37, 10_000), (5_000, 100), (20_000, 1_000)])
def test_selected_quantiles_equal_numpy(spark, rows, accuracy):
    draw = np.random.default_rng(rows)
    values = np.where(draw.random(rows) < 0.3, 7.0, draw.lognormal(2, 2, rows))  # a third of the rows tie
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "v double").repartition(13)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    assert np.allclose(selected_quantiles(df, "v", probs, accuracy), np.quantile(values, probs), rtol=1e-12)


def test_only_values_near_an_edge_are_ordered(spark, monkeypatch):
    seen = []
    ordered = quantiles.quantiles_from_counts
    monkeypatch.setattr(quantiles, "quantiles_from_counts", lambda counts, *rest: seen.append(counts.count()) or ordered(counts, *rest))
    df = spark.range(200_000).select(F.col("id").cast("double").alias("v"))
    assert selected_quantiles(df, "v", [0.25, 0.5]) == [49_999.75, 99_999.5]
    assert seen[0] < 500
