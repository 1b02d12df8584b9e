"""Log-gamma and log-beta as Spark column expressions.

Spark has no log-gamma function. The shifted Stirling series below is accurate
to about 1e-14 for any positive argument and uses only ``log``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
_SHIFT = 10
# Stirling series coefficients B(2k) / (2k (2k - 1)) for k = 1..5.
_STIRLING = [1.0 / 12.0, -1.0 / 360.0, 1.0 / 1260.0, -1.0 / 1680.0, 1.0 / 1188.0]


def log_gamma(z: Column) -> Column:
    """ln Gamma(z) for z > 0."""
    w = z + F.lit(float(_SHIFT))
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    series = F.lit(_STIRLING[-1])
    for coef in reversed(_STIRLING[:-1]):
        series = F.lit(coef) + inv2 * series
    stirling = (w - F.lit(0.5)) * F.log(w) - w + F.lit(_HALF_LOG_2PI) + inv * series
    prod = z
    for k in range(1, _SHIFT):
        prod = prod * (z + F.lit(float(k)))
    return stirling - F.log(prod)


def log_beta(a: float, b: float) -> float:
    """ln B(a, b) for driver-side constants."""
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def log_gamma_array(z: np.ndarray) -> np.ndarray:
    """ln Gamma(z) for an array of z > 0, by the same series as ``log_gamma``."""
    z = np.asarray(z, dtype=float)
    w = z + _SHIFT
    inv = 1.0 / w
    inv2 = inv * inv
    series = np.full_like(w, _STIRLING[-1])
    for coef in reversed(_STIRLING[:-1]):
        series = coef + inv2 * series
    stirling = (w - 0.5) * np.log(w) - w + _HALF_LOG_2PI + inv * series
    prod = z.copy()
    for k in range(1, _SHIFT):
        prod = prod * (z + k)
    return stirling - np.log(prod)
