"""Gamma-Gamma spend model formulas as column expressions.

A customer's spend per purchase varies around a personal mean, and the
personal means are gamma distributed across customers (``p``, ``q``, ``v``).
Inputs are ``x`` repeat purchases and ``m`` their mean value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from clvspark.functions.special import log_gamma


def _col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(float(value))


def log_likelihood_count_part(p, q, x: Column, lg_q) -> Column:
    """``ln Gamma(px+q) - ln Gamma(px) - ln Gamma(q)``: depends on the count only."""
    x = x.cast("double")
    px = _col(p) * x
    return log_gamma(px + _col(q)) - log_gamma(px) - _col(lg_q)


def log_likelihood_value_part(p, q, v, x: Column, m: Column) -> Column:
    """The terms of the log-likelihood that involve the mean value ``m``."""
    x = x.cast("double")
    pc, qc, vc = map(_col, (p, q, v))
    px = pc * x
    return (
        qc * F.log(vc)
        + (px - F.lit(1.0)) * F.log(m)
        + px * F.log(x)
        - (px + qc) * F.log(vc + x * m)
    )


def log_likelihood(p: float, q: float, v: float, x: Column, m: Column) -> Column:
    """Per-customer Gamma-Gamma log-likelihood (``x > 0``, ``m > 0``)."""
    return log_likelihood_count_part(p, q, x, math.lgamma(q)) + log_likelihood_value_part(p, q, v, x, m)


def expected_spend(p: float, q: float, v: float, x, m) -> Column:
    """Expected value of a future purchase, ``p (v + x m) / (p x + q - 1)``.

    A customer without repeat purchases gets the population mean ``p v / (q - 1)``
    whatever ``m`` holds. The value is null where the expectation does not exist
    (a non-positive denominator, e.g. ``q <= 1`` for ``x = 0``).
    """
    x = _col(x).cast("double")
    m = _col(m)
    xm = F.when(x == 0, F.lit(0.0)).otherwise(x * m)
    denom = F.lit(p) * x + F.lit(q - 1.0)
    return F.when(denom > 0, F.try_divide(F.lit(p) * (F.lit(v) + xm), denom))


def value_part_derivatives(p, q, v, x: Column, m: Column) -> list[Column]:
    """Value, gradient and Hessian of ``log_likelihood_value_part`` in (p, q, v).

    Returns 10 columns: the value, three first derivatives, then the upper
    triangle of second derivatives in the order pp, pq, pv, qq, qv, vv.
    """
    x = x.cast("double")
    pc, qc, vc = map(_col, (p, q, v))
    one, zero = F.lit(1.0), F.lit(0.0)
    vxm = vc + x * m
    lvxm = F.log(vxm)
    value = qc * F.log(vc) + (pc * x - one) * F.log(m) + pc * x * F.log(x) - (pc * x + qc) * lvxm
    g_p = x * (F.log(m) + F.log(x) - lvxm)
    g_q = F.log(vc) - lvxm
    g_v = qc / vc - (pc * x + qc) / vxm
    h_pv = -x / vxm
    h_qv = one / vc - one / vxm
    h_vv = -qc / (vc * vc) + (pc * x + qc) / (vxm * vxm)
    return [value, g_p, g_q, g_v, zero, zero, h_pv, zero, h_qv, h_vv]
