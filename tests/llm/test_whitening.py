import numpy as np
import pytest

from clvspark.llm import jobs
from clvspark.llm.spectrum import characteristic_polynomial, largest_components
from clvspark.llm.whitening import whitened_vectors


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")


def test_polynomial_is_exact(spark):
    # (x - 1)(x - 2)(x - 3) with large factors, and a matrix that needs a pivot swap.
    big = 10**30
    assert characteristic_polynomial(spark, np.diag(np.array([big, 2 * big, 3 * big], object))) == [-6 * big**3, 11 * big**2, -6 * big, 1]
    swap = np.array([[2, 0, 1], [0, 2, 0], [1, 0, 2]], object)
    assert characteristic_polynomial(spark, swap) == [-6, 11, -6, 1]


@pytest.mark.parametrize("spectrum", [[9, 7, 4, 4, 4, 1], [5, 5, 5, 5, 5, 5], [8, 3, 0, 0, 0, 0]])
def test_equal_and_zero_eigenvalues(spark, spectrum):
    # An integer matrix with these eigenvalues, times 36: a reflection has the entries of 6 I - 2 v v'.
    turn = 6 * np.eye(6, dtype=object).astype(int) - 2 * np.outer([1] * 6, [1] * 6)
    matrix = (turn @ np.diag(spectrum) @ turn).astype(object)
    values, vectors = largest_components(spark, matrix, 6)
    positive = [36 * v for v in spectrum if v]
    assert [float(v) for v in values] == pytest.approx(positive)
    assert np.allclose(vectors.T @ vectors, np.eye(len(positive)), atol=1e-15)
    assert np.allclose(matrix.astype(float) @ vectors, vectors * positive, atol=1e-12)


def test_equals_whitening_by_numpy(spark):
    draw = np.random.default_rng(3)
    data = (draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12))).astype(np.float32)
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(data)]
    rows += [(7, rows[7][1], "x"), (8, rows[7][1], "x"), (9, None, "x"), (10, rows[3][1][:-1] + [None], "x"), (11, rows[3][1][:-1] + [float("inf")], "x")]
    found = whitened_vectors(_table(spark, rows), components=5).toPandas()
    assert len(found) == 302 * 5 and set(found["n"]) == {300}
    whole = np.floor(64 * data.astype(float)) + 1_000_000
    away = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / 300)
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    wanted = away @ vectors / np.sqrt(values)
    got = found[found["vec_id"] >= 12].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    wanted *= np.sign((got * wanted[12:]).sum(axis=0))
    assert np.allclose(got, wanted[12:], atol=1e-9)
    shares = found.groupby("component")["explained"].first()
    assert np.allclose(shares, values / (away**2).sum() * 300, rtol=1e-12)
    assert 0 <= found["identity_error"].max() < 1e-12
    exact = ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert (found[found["vec_id"] == 20]["deviation"].astype(float) == exact[20]).all()
    assert len(found[found["vec_id"] == 7]) == 10


def test_tables_without_variance(spark):
    assert whitened_vectors(_table(spark, [])).count() == 0
    assert whitened_vectors(_table(spark, [(1, [0.5, 1.0], None), (2, [0.5, 1.0], None), (3, None, None)])).count() == 0
    two = whitened_vectors(_table(spark, [(1, [1.0], None), (2, [], None), (None, [0.0, 0.0], None)])).collect()
    assert sorted((r.vec_id or 0, abs(r.whitened), r.deviation) for r in two) == [(0, 1.0, 64**2), (1, 1.0, 64**2), (2, 1.0, 64**2)]


def test_job_covers_every_vector(spark, data_root):
    table = jobs.whitened_embeddings(spark, f"{data_root}/sf0.001")
    assert table.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert table.count() == 16 * spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").where("embedding is not null").count()
