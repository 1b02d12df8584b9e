"""Power series evaluated per row.

The number of terms is chosen per row from the series argument, so a series
converges to double precision whatever the argument: a handful of terms for a
small argument, a few hundred close to one.

The Gauss hypergeometric series runs as an Arrow-batched pandas UDF: numpy
advances the term recurrence for a whole batch at once and drops rows as they
converge. A Spark higher-order fold gives the same values but interprets its
lambda per element, which is tens of times slower on long series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_EPS = math.log(1e-17)


def terms_needed(z: Column, growth: float = 0.0) -> Column:
    """Terms for a series whose term ratio tends to ``z`` (0 <= z < 1).

    ``growth`` is the power of k by which the terms may grow before the
    geometric decay takes over; it adds the terms needed to absorb it.
    """
    lnz = F.log(z)
    k0 = F.lit(_LOG_EPS) / lnz
    k = k0 + F.lit(max(growth, 0.0)) * F.log(k0 + F.lit(1.0)) / (-lnz)
    return F.when(z > 0, F.ceil(k).cast("int") + F.lit(2)).otherwise(F.lit(1))


def power_series(first: Column, ratio, n_terms: Column) -> Column:
    """Sum ``first + t1 + t2 + ...`` where ``t(k+1) = t(k) * ratio(k)``, as a Spark fold.

    ``ratio`` maps the term index ``k`` (a double column, 0-based) to the ratio
    of term ``k + 1`` to term ``k``. ``n_terms`` must be at least 1.
    """
    init = F.struct(first.alias("term"), first.alias("total"))

    def merge(acc, k):
        term = acc["term"] * ratio(k.cast("double"))
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    steps = F.sequence(F.lit(0), F.greatest(n_terms, F.lit(1)) - F.lit(1))
    return F.aggregate(steps, init, merge, lambda acc: acc["total"])


def hyp2f1_values(a: float, b: float, c: np.ndarray, z: np.ndarray, growth: float) -> np.ndarray:
    """2F1(a, b; c; z) for arrays ``c`` and ``0 <= z < 1``, by the term recurrence."""
    c = np.asarray(c, dtype=float)
    z = np.asarray(z, dtype=float)
    total = np.ones_like(z)
    with np.errstate(divide="ignore", invalid="ignore"):
        lnz = np.log(z)
        k0 = _LOG_EPS / lnz
        extra = max(growth, 0.0) * np.log(k0 + 1.0) / (-lnz)
        n_terms = np.where(z > 0, np.ceil(k0 + extra) + 2.0, 1.0)
    n_terms = np.where(np.isfinite(n_terms), n_terms, 1.0)
    active = np.nonzero(n_terms > 1)[0]
    term = np.ones(active.size)
    k = 0
    while active.size:
        term = term * (a + k) * (b + k) * z[active] / ((c[active] + k) * (k + 1.0))
        total[active] += term
        k += 1
        keep = n_terms[active] > k + 1
        active, term = active[keep], term[keep]
    return total


def hyp2f1(a: float, b: float, c: Column, z: Column, c_min: float) -> Column:
    """Gauss hypergeometric 2F1(a, b; c; z) for 0 <= z < 1 and c >= c_min > 0.

    For large k the term ratio is about z (1 + (a + b - c - 1) / k), so the
    terms grow at most like k^(a + b - c_min - 1) before decaying.
    """
    growth = a + b - c_min - 1.0

    @F.pandas_udf(T.DoubleType())
    def series(cs: pd.Series, zs: pd.Series) -> pd.Series:
        return pd.Series(hyp2f1_values(a, b, cs.to_numpy(), zs.to_numpy(), growth))

    return series(c, z)


def hyp2f1_over_time(a: float, b: float, c: Column, age: Column, times: list[float], c_min: float) -> Column:
    """2F1(a, b; c; t / (age + t)) for every one of ``times``, as one array per row.

    All times of a row travel to Python and back as a single row.
    """
    growth = a + b - c_min - 1.0
    steps = np.array(times, dtype=float)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def series(cs: pd.Series, ages: pd.Series) -> pd.Series:
        z = steps / (ages.to_numpy()[:, None] + steps)
        values = hyp2f1_values(a, b, np.repeat(cs.to_numpy(), len(steps)), z.ravel(), growth)
        return pd.Series(list(values.reshape(z.shape)))

    return series(c, age)
