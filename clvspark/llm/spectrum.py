"""The largest eigenvalues and eigenvectors of an integer matrix, from its exact characteristic polynomial.

The matrix is symmetric without negative eigenvalues, as a scatter matrix is.
Its size is the number of dimensions, whatever the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Binary digits of an eigenvalue, counted from the matrix's trace, and of the numbers that find its vector.
ROOT_BITS, WORK_BITS = 160, 320


def _primes(bits: int) -> list[int]:
    """Primes below 2**31, largest first, whose product has more than ``bits`` bits."""
    small = np.array([p for p in range(3, 46341, 2) if all(p % q for q in range(3, math.isqrt(p) + 1, 2))])
    found, candidate = [], 2**31 - 1
    while sum(p.bit_length() - 1 for p in found) <= bits:
        if (candidate % small).all():
            found.append(candidate)
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime below 2**31, constant first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, size - 1):  # to Hessenberg form, by similar matrices
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        swap = k + pivots[0]
        h[[k, swap]] = h[[swap, k]]
        h[:, [k, swap]] = h[:, [swap, k]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading submatrices
    leading[0, 0] = 1
    for k in range(size):
        leading[k + 1, 1:] = leading[k, :-1]
        product = 1
        for i in range(k, -1, -1):
            leading[k + 1] = (leading[k + 1] - leading[i] * (int(h[i, k]) * product % p)) % p
            product = product * int(h[i, i - 1]) % p if i else 0
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first: one small task per prime, joined by the Chinese remainder theorem."""
    size = len(matrix)
    # The absolute coefficients of (x + mean eigenvalue) ** size are no smaller than the polynomial's.
    primes = _primes(size * (int(np.trace(matrix)) // size + 2).bit_length() + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["prime", "coefficients"])

    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    whole = math.prod(primes)
    total = [0] * (size + 1)
    for prime, coefficients in table.mapInArrow(run, "prime long, coefficients array<long>").collect():
        rest = whole // prime
        weight = rest * pow(rest, -1, prime)
        total = [t + c * weight for t, c in zip(total, coefficients)]
    return [t - whole if t > whole // 2 else t for t in (t % whole for t in total)]


class _Roots:
    """Roots of a polynomial with only real roots, none negative, in units of ``2 ** -shift``."""

    def __init__(self, coefficients: list[int], shift: int):
        degree = len(coefficients) - 1
        self._coefficients = [c << shift * (degree - k) for k, c in enumerate(coefficients)]
        self._known: dict[int, int] = {}

    def above(self, t: int) -> int:
        """How many roots lie above t, each with its multiplicity.

        That is the number of sign changes in the coefficients around t:
        Descartes' rule is exact when all roots are real.
        """
        if t not in self._known:
            c = list(self._coefficients)
            for i in range(len(c) - 1):
                for j in range(len(c) - 2, i - 1, -1):
                    c[j] += t * c[j + 1]
            signs = [v > 0 for v in c if v]
            self._known[t] = sum(a != b for a, b in zip(signs, signs[1:]))
        return self._known[t]

    def _value(self, t: int) -> int:
        total = 0
        for c in reversed(self._coefficients):
            total = total * t + c
        return total

    def root(self, number: int, upper: int) -> int:
        """The root with this number, from 1 by falling size, rounded up; none lies above ``upper``."""
        low, high = -1, upper
        while high - low > 1:
            middle = (low + high) // 2
            if self.above(low) - self.above(high) == 1:  # alone here, so the sign tells its side
                more = self.above(high)
                value = self._value(middle)
                self._known.setdefault(middle, more + (value != 0 and (value > 0) == (more % 2 == 1)))
            if self.above(middle) >= number:
                low = middle
            else:
                high = middle
        return high


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a system of fixed-point numbers by elimination; a pivot of zero counts as the smallest number."""
    a = np.column_stack([matrix, right])
    size = len(a)
    for k in range(size):
        best = max(range(k, size), key=lambda i: abs(a[i, k]))
        a[[k, best]] = a[[best, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1 :, k] << WORK_BITS) // a[k, k]
        a[k + 1 :, k:] -= (factor[:, None] * a[k, k:]) >> WORK_BITS
    out = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        out[k] = ((a[k, size] << WORK_BITS) - (a[k, k + 1 : size] * out[k + 1 :]).sum()) // a[k, k]
    return out


def _unit(vector: np.ndarray) -> np.ndarray:
    return (vector << WORK_BITS) // math.isqrt(int((vector * vector).sum()))


def largest_components(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[list[Fraction], np.ndarray]:
    """Up to ``count`` positive eigenvalues by falling size, and a unit eigenvector in each column.

    ``matrix`` holds Python integers. Equal eigenvalues get vectors at right
    angles that span their space.
    """
    size, trace = len(matrix), int(np.trace(matrix)) if len(matrix) else 0
    if not trace:
        return [], np.zeros((size, 0))
    divisor = math.gcd(*(int(v) for v in matrix.ravel()))
    matrix, trace = matrix // divisor, trace // divisor
    shift = max(0, ROOT_BITS - trace.bit_length())
    roots = _Roots(characteristic_polynomial(spark, matrix), shift)
    values, vectors = [], []
    draw = np.random.default_rng(0)
    for number in range(1, min(count, roots.above(0)) + 1):
        root = roots.root(number, trace << shift)
        shifted = (matrix << WORK_BITS) // trace
        shifted[np.diag_indices(size)] -= (root << WORK_BITS) // (trace << shift)
        vector = _unit(draw.integers(1, 1 << 30, size).astype(object))
        for _ in range(2):
            vector = _unit(_solve(shifted, vector))
            for other in vectors:
                vector = vector - (((vector * other).sum() >> WORK_BITS) * other >> WORK_BITS)
            vector = _unit(vector)
        values.append(Fraction(root * divisor, 1 << shift))
        vectors.append(vector)
    return values, np.array([[int(x) / (1 << WORK_BITS) for x in v] for v in vectors]).T
