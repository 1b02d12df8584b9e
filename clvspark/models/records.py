"""Fitted model parameters, small enough to travel with the plan as literals."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column

from clvspark.functions import bgnbd, gamma_gamma
from clvspark.functions.clv import WEEKS_PER_MONTH, discounted_value


@dataclass(frozen=True)
class PurchaseModel:
    """BG/NBD parameters; ``alpha`` in weeks."""

    r: float
    alpha: float
    a: float
    b: float
    objective: float | None = None
    iterations: int = 0
    converged: bool = True
    at_bound: bool = False

    def expected_purchases(self, t, x="frequency", tx="recency", T="tenure") -> Column:
        return bgnbd.expected_purchases(self.r, self.alpha, self.a, self.b, t, x, tx, T)

    def expected_purchases_over_time(self, times: list[float], x="frequency", tx="recency", T="tenure") -> Column:
        return bgnbd.expected_purchases_over_time(self.r, self.alpha, self.a, self.b, times, x, tx, T)

    def probability_alive(self, x="frequency", tx="recency", T="tenure") -> Column:
        return bgnbd.probability_alive(self.r, self.alpha, self.a, self.b, x, tx, T)

    def purchase_count_probability(self, n: int, t) -> Column:
        return bgnbd.purchase_count_probability(self.r, self.alpha, self.a, self.b, n, t)

    def as_row(self) -> dict:
        return asdict(self)


@dataclass(frozen=True)
class SpendModel:
    """Gamma-Gamma parameters."""

    p: float
    q: float
    v: float
    objective: float | None = None
    iterations: int = 0
    converged: bool = True
    at_bound: bool = False

    def expected_spend(self, x="frequency", m="monetary") -> Column:
        return gamma_gamma.expected_spend(self.p, self.q, self.v, x, m)

    def population_mean_exists(self) -> bool:
        return self.q > 1.0

    def discounted_value(
        self,
        purchases: PurchaseModel,
        months: int = 3,
        discount_rate: float = 0.01,
        weeks_per_month: float = WEEKS_PER_MONTH,
        x="frequency",
        tx="recency",
        T="tenure",
        m="monetary",
    ) -> Column:
        return discounted_value(
            self.expected_spend(x, m),
            purchases.r,
            purchases.alpha,
            purchases.a,
            purchases.b,
            x,
            tx,
            T,
            months,
            discount_rate,
            weeks_per_month,
        )

    def as_row(self) -> dict:
        return asdict(self)
