"""Discounted customer lifetime value from the two models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clvspark.functions.bgnbd import expected_purchases

# Weeks in an average month: 365 days / 12 months / 7 days.
WEEKS_PER_MONTH = 4.345


def discounted_value(
    spend: Column,
    r: float,
    alpha: float,
    a: float,
    b: float,
    x,
    tx,
    T,
    months: int = 3,
    discount_rate: float = 0.01,
    weeks_per_month: float = WEEKS_PER_MONTH,
) -> Column:
    """``spend * sum_k (Y(k w) - Y((k-1) w)) / (1 + d)^k`` over ``k = 1..months``.

    Purchases expected in month ``k`` are discounted at the monthly rate ``d``
    at the end of that month.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    total = F.lit(0.0)
    previous = F.lit(0.0)
    for k in range(1, months + 1):
        current = expected_purchases(r, alpha, a, b, k * weeks_per_month, x, tx, T)
        total = total + (current - previous) / F.lit((1.0 + discount_rate) ** k)
        previous = current
    return spend * total
