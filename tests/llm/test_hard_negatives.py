import numpy as np
import pytest
from pyspark.sql import functions as F

from clvspark.llm.hard_negatives import hard_negatives

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def _by_comparing_all(rows, scale, positives, negatives, percent, is_anchor):
    """The same search without a tree."""
    rows = [(i, label, np.floor(scale * np.array(v, np.float32).astype(float)).astype(int)) for i, v, label in rows if v is not None and label is not None]
    out = []
    for at, (anchor, label, vector) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(vector @ v), i, other != label) for k, (i, other, v) in enumerate(rows) if k != at)
        for score, positive, _ in [s for s in scored if not s[2]][:positives]:
            fits = [s for s in scored if s[2] and -percent * score <= -100 * s[0] <= -100 * score][:negatives]
            out += [(anchor, positive, r, i, -score, -s) for r, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf_rows, spread", [(20, 0.2), (20, 1.5), (10_000, 0.2)])
def test_equals_comparing_all_pairs(spark, leaf_rows, spread):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + spread * draw.normal(size=6)).astype(np.float32).tolist(), int(draw.integers(3))) for i in range(600)]
    rows += [(700 + i, rows[5][1], i % 2) for i in range(80)]  # copies, so that scores tie
    rows += [(900, None, 1), (901, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("row", F.lit("x"))
    found = hard_negatives(table, F.col("vec_id") % 20 == 0, positives=4, negatives=3, least_percent=70, scale=16, leaf_rows=leaf_rows)
    assert found.columns == COLUMNS
    wanted = _by_comparing_all(rows, 16, 4, 3, 70, lambda i: i % 20 == 0)
    assert sorted(map(tuple, found.collect())) == wanted and len(wanted) > 100


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<double>, label string"
    mine = lambda rows: sorted(map(tuple, hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 0, scale=1).collect()))
    assert mine([]) == []
    assert mine([(0, [1.0], "a")]) == []
    odd = [(None, [3.0], "a"), (0, [float("nan")], "a"), (3, [9.0, None], "b"), (4, [], "a"), (5, None, "b")]
    assert mine([(0, [3.0, 1.0], "a"), (1, [3.0], "a"), (1, [3.0], "a"), (2, [3.0, 0.0, 5.0], "b"), *odd]) == [(0, 1, 1, 2, 9, 9)] * 2
    assert mine([(0, [3.0], "a"), (1, [-1.0], "a"), (2, [-1.0], "b")]) == []
