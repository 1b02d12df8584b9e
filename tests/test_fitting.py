import math

import numpy as np
import pytest

from clvspark.models.fitting import fit_bgnbd, fit_gamma_gamma


def _bgnbd_objective(rows, r, alpha, a, b, penalizer):
    total = 0.0
    for x, tx, T in rows:
        odds = 0.0
        if x > 0:
            odds = a / (b + x - 1) * ((alpha + T) / (alpha + tx)) ** (r + x)
        total += (
            math.lgamma(r + x) - math.lgamma(r)
            + math.lgamma(a) + math.lgamma(b + x) - math.lgamma(a + b + x)
            - (math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b))
            + r * math.log(alpha) - (r + x) * math.log(alpha + T) + math.log1p(odds)
        )
    return -total / len(rows) + penalizer * (r * r + alpha * alpha + a * a + b * b)


def _gg_objective(rows, p, q, v, penalizer):
    total = 0.0
    for x, m in rows:
        total += (
            math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q) + q * math.log(v)
            + (p * x - 1) * math.log(m) + p * x * math.log(x) - (p * x + q) * math.log(v + x * m)
        )
    return -total / len(rows) + penalizer * (p * p + q * q + v * v)


def _simulate(n, r, alpha, a, b, p, q, v, seed=3):
    rng = np.random.default_rng(seed)
    lam = rng.gamma(r, 1.0 / alpha, n)
    drop = rng.beta(a, b, n)
    nu = rng.gamma(q, 1.0 / v, n)
    tenure = rng.uniform(10, 80, n)
    rows = []
    for i in range(n):
        t, x, tx = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1.0 / lam[i])
            if t > tenure[i]:
                break
            x, tx = x + 1, t
            if rng.random() < drop[i]:
                break
        m = float(rng.gamma(p, 1.0 / nu[i], x).mean()) if x > 0 else 0.0
        rows.append((i, float(np.floor(tx * 7) / 7), float(np.floor(tenure[i] * 7) / 7), x, m))
    return rows


@pytest.fixture(scope="module")
def simulated(spark):
    rows = _simulate(3000, 0.8, 6.0, 0.7, 3.0, 4.0, 3.5, 20.0)
    return spark.createDataFrame(rows, "customer_id long, recency double, tenure double, frequency long, monetary double")


def test_bgnbd_recovers_parameters(simulated):
    model = fit_bgnbd(simulated, penalizer=0.0)
    assert model.converged
    assert (model.r, model.alpha, model.a, model.b) == pytest.approx((0.8, 6.0, 0.7, 3.0), rel=0.35)


def test_bgnbd_reaches_the_penalised_optimum(simulated):
    model = fit_bgnbd(simulated, penalizer=0.001)
    rows = [(r["frequency"], r["recency"], r["tenure"]) for r in simulated.collect()]
    s = max(T for _, _, T in rows)
    scaled = [(x, tx / s, T / s) for x, tx, T in rows]
    best = (model.r, model.alpha / s, model.a, model.b)
    f0 = _bgnbd_objective(scaled, *best, 0.001)
    assert model.objective == pytest.approx(f0, rel=1e-9)
    for i in range(4):
        for step in (1.001, 0.999):
            moved = list(best)
            moved[i] *= step
            assert _bgnbd_objective(scaled, *moved, 0.001) >= f0 - 1e-12


def test_gamma_gamma_recovers_and_reaches_optimum(simulated):
    repeaters = simulated.where("frequency > 0")
    free = fit_gamma_gamma(repeaters, penalizer=0.0)
    assert free.converged
    assert (free.p, free.q, free.v) == pytest.approx((4.0, 3.5, 20.0), rel=0.35)
    model = fit_gamma_gamma(repeaters, penalizer=0.01)
    rows = [(r["frequency"], r["monetary"]) for r in repeaters.collect()]
    best = (model.p, model.q, model.v)
    f0 = _gg_objective(rows, *best, 0.01)
    assert model.objective == pytest.approx(f0, rel=1e-9)
    for i in range(3):
        for step in (1.001, 0.999):
            moved = list(best)
            moved[i] *= step
            assert _gg_objective(rows, *moved, 0.01) >= f0 - 1e-12
