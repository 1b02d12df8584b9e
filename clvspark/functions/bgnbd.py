"""BG/NBD purchase model formulas as column expressions.

A live customer buys as a Poisson process whose rate is gamma distributed
across customers (shape ``r``, rate ``alpha``); after each purchase they drop
out with a probability that is beta distributed (``a``, ``b``). Inputs per
customer are ``x`` purchases after the first, ``tx`` the time of the last
purchase and ``T`` the time since the first, all measured from the first
purchase in the same unit as ``alpha`` (weeks here).
"""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from clvspark.functions import series as _series
from clvspark.functions.series import hyp2f1, hyp2f1_over_time, power_series, terms_needed

# The series UDF needs only numpy and pandas on the executors; shipping its
# module by value spares installing this package there.
cloudpickle.register_pickle_by_value(_series)
from clvspark.functions.special import log_beta, log_gamma


def _col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(float(value))


def log_alive_odds(r, alpha, a, b, x: Column, tx: Column, T: Column) -> Column:
    """ln of a/(b+x-1) * ((alpha+T)/(alpha+tx))^(r+x), the odds of having dropped out.

    Only meaningful for ``x > 0``; callers mask ``x = 0``.
    """
    r, alpha, a, b = map(_col, (r, alpha, a, b))
    return (
        F.log(a)
        - F.log(b + x - F.lit(1.0))
        + (r + x) * (F.log(alpha + T) - F.log(alpha + tx))
    )


def probability_alive(r, alpha, a, b, x, tx, T) -> Column:
    """Probability that a customer hasn't dropped out yet; 1 without repeat purchases.

    Written with the log-odds, so it stays between 0 and 1 for any number of purchases.
    """
    x, tx, T = _col(x).cast("double"), _col(tx), _col(T)
    return F.when(x > 0, F.exp(-_log1p_exp(log_alive_odds(r, alpha, a, b, x, tx, T)))).otherwise(F.lit(1.0))


def _log1p_exp(v: Column) -> Column:
    """ln(1 + e^v) without overflow."""
    return F.greatest(v, F.lit(0.0)) + F.log1p(F.exp(-F.abs(v)))


def log_likelihood_count_part(r, a, b, x: Column, lg_r, lg_b, lg_ab) -> Column:
    """The terms of the log-likelihood that depend on the purchase count only.

    ``ln Gamma(r+x) - ln Gamma(r) + ln B(a, b+x) - ln B(a, b)``, with the
    constants ``lg_r``, ``lg_b``, ``lg_ab`` = ln Gamma of ``r``, ``b``, ``a+b``.
    """
    x = x.cast("double")
    rc, ac, bc = map(_col, (r, a, b))
    return (
        log_gamma(rc + x) - _col(lg_r)
        + log_gamma(bc + x) - log_gamma(ac + bc + x)
        - _col(lg_b) + _col(lg_ab)
    )


def log_likelihood_time_part(r, alpha, a, b, x: Column, tx: Column, T: Column) -> Column:
    """The terms of the log-likelihood that involve recency and tenure."""
    x = x.cast("double")
    rc, alc, ac, bc = map(_col, (r, alpha, a, b))
    odds = F.when(
        x > 0, _log1p_exp(log_alive_odds(rc, alc, ac, bc, x, tx, T))
    ).otherwise(F.lit(0.0))
    return rc * F.log(alc) - (rc + x) * F.log(alc + T) + odds


def log_likelihood(r: float, alpha: float, a: float, b: float, x: Column, tx: Column, T: Column) -> Column:
    """Per-customer BG/NBD log-likelihood."""
    count_part = log_likelihood_count_part(
        r, a, b, x, math.lgamma(r), math.lgamma(b), math.lgamma(a + b)
    )
    return count_part + log_likelihood_time_part(r, alpha, a, b, x, tx, T)


def _purchases_if_alive(a: float, c: Column, z: Column, series: Column) -> Column:
    return c / F.lit(a - 1.0) * (F.lit(1.0) - F.pow(F.lit(1.0) - z, F.lit(a - 1.0)) * series)


def expected_purchases_over_time(r: float, alpha: float, a: float, b: float, times: list[float], x, tx, T) -> Column:
    """``expected_purchases`` for every one of ``times``, as an array; each above 0."""
    if abs(a - 1.0) <= 1e-8:
        return F.array(*(expected_purchases(r, alpha, a, b, t, x, tx, T) for t in times))
    c, age = F.lit(a + b - 1.0) + _col(x).cast("double"), F.lit(alpha) + _col(T)
    series = hyp2f1_over_time(a + b - 1.0 - r, a - 1.0, c, age, times, c_min=a + b - 1.0)
    alive = probability_alive(r, alpha, a, b, x, tx, T)
    each = F.arrays_zip(F.array(*(F.lit(float(t)) for t in times)).alias("t"), series.alias("s"))
    return F.transform(each, lambda e: _purchases_if_alive(a, c, e["t"] / (age + e["t"]), e["s"]) * alive)


def expected_purchases(r: float, alpha: float, a: float, b: float, t, x, tx, T) -> Column:
    """Expected purchases in (T, T + t] given the customer's history.

    Uses the Euler transform of the published formula,
    ``(1-z)^(r+x) 2F1(r+x, b+x; c; z) = (1-z)^(a-1) 2F1(a+b-1-r, a-1; c; z)``,
    whose series converges in a few terms even for heavy buyers where the
    untransformed one overflows. Zero at ``t = 0``.
    """
    x = _col(x).cast("double")
    tx, T, t = _col(tx), _col(T), _col(t)
    c = F.lit(a + b - 1.0) + x
    z = t / (F.lit(alpha) + T + t)
    odds = F.when(
        x > 0, F.exp(log_alive_odds(r, alpha, a, b, x, tx, T))
    ).otherwise(F.lit(0.0))
    if abs(a - 1.0) > 1e-8:
        series = hyp2f1(a + b - 1.0 - r, a - 1.0, c, z, c_min=a + b - 1.0)
        core = _purchases_if_alive(a, c, z, series)
    else:
        # Limit a -> 1: c * (-ln(1-z) - sum_k (A)_k z^k / ((c)_k k)), A = b - r.
        big_a = b - r
        first = F.lit(big_a) * z / c

        def ratio(k):
            k1 = k + F.lit(1.0)
            return (F.lit(big_a) + k1) * z * k1 / ((c + k1) * (k1 + F.lit(1.0)))

        tail = power_series(first, ratio, terms_needed(z))
        core = -c * (F.log1p(-z) + tail)
    return F.when(t <= 0, F.lit(0.0)).otherwise(core / (F.lit(1.0) + odds))


def purchase_count_probability(r: float, alpha: float, a: float, b: float, n: int, t) -> Column:
    """Probability that a customer makes exactly ``n`` purchases in a period of length ``t``."""
    t = _col(t)
    base = F.pow(F.lit(alpha) / (F.lit(alpha) + t), F.lit(r))
    share = t / (F.lit(alpha) + t)

    def nb(j: int) -> Column:
        coef = math.exp(math.lgamma(r + j) - math.lgamma(r) - math.lgamma(j + 1))
        return F.lit(coef) * base * F.pow(share, F.lit(float(j)))

    lb = log_beta(a, b)
    prob = F.lit(math.exp(log_beta(a, b + n) - lb)) * nb(n)
    if n > 0:
        below = F.lit(0.0)
        for j in range(n):
            below = below + nb(j)
        prob = prob + F.lit(math.exp(log_beta(a + 1.0, b + n - 1.0) - lb)) * (F.lit(1.0) - below)
    return prob


def time_part_derivatives(r, alpha, a, b, x: Column, tx: Column, T: Column) -> list[Column]:
    """Value, gradient and Hessian of ``log_likelihood_time_part`` in (r, alpha, a, b).

    Returns 15 columns: the value, the four first derivatives, then the upper
    triangle of second derivatives in the order rr, r-alpha, ra, rb,
    alpha-alpha, alpha-a, alpha-b, aa, ab, bb. With the log-odds of dropout
    ``u`` and ``s = 1 / (1 + e^-u)`` the logistic of it, the dropout term
    ``ln(1 + e^u)`` has gradient ``s du`` and Hessian ``s (1 - s) du du' + s d2u``.
    """
    x = x.cast("double")
    rc, alc, ac, bc = map(_col, (r, alpha, a, b))
    one = F.lit(1.0)
    at, atx = alc + T, alc + tx
    lt = F.log(at)
    repeat = x > 0
    # Only customers with repeat purchases have a dropout term; the others get
    # a harmless stand-in so no expression divides by zero.
    bx = F.when(repeat, bc + x - one).otherwise(one)
    u = F.log(ac) - F.log(bx) + (rc + x) * (lt - F.log(atx))
    s = F.when(repeat, one / (one + F.exp(-u))).otherwise(F.lit(0.0))
    s1 = s * (one - s)
    u_r = lt - F.log(atx)
    d = one / at - one / atx
    u_al = (rc + x) * d
    u_a = one / ac
    u_b = -one / bx
    u_r_al = d
    u_al_al = (rc + x) * (one / (atx * atx) - one / (at * at))
    u_aa = -one / (ac * ac)
    u_bb = one / (bx * bx)
    value = rc * F.log(alc) - (rc + x) * lt + F.when(repeat, _log1p_exp(u)).otherwise(F.lit(0.0))
    g_r = F.log(alc) - lt + s * u_r
    g_al = rc / alc - (rc + x) / at + s * u_al
    g_a = s * u_a
    g_b = s * u_b
    h_rr = s1 * u_r * u_r
    h_ral = one / alc - one / at + s1 * u_r * u_al + s * u_r_al
    h_ra = s1 * u_r * u_a
    h_rb = s1 * u_r * u_b
    h_alal = -rc / (alc * alc) + (rc + x) / (at * at) + s1 * u_al * u_al + s * u_al_al
    h_ala = s1 * u_al * u_a
    h_alb = s1 * u_al * u_b
    h_aa = s1 * u_a * u_a + s * u_aa
    h_ab = s1 * u_a * u_b
    h_bb = s1 * u_b * u_b + s * u_bb
    return [value, g_r, g_al, g_a, g_b, h_rr, h_ral, h_ra, h_rb, h_alal, h_ala, h_alb, h_aa, h_ab, h_bb]
