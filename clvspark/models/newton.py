"""Damped Newton minimisation over log-parameters.

The caller supplies ``evaluate(theta) -> (value, gradient, hessian)``; in the
fits this is one distributed aggregate per call. ``stencil`` and
``derivatives`` give the same triple by central differences for terms cheap
enough to evaluate many times on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass
class NewtonResult:
    theta: np.ndarray
    value: float
    iterations: int
    converged: bool
    at_bound: bool


def stencil(theta: np.ndarray, h: float) -> list[np.ndarray]:
    n = len(theta)
    pts = [theta.copy()]
    for i in range(n):
        for sign in (1.0, -1.0):
            p = theta.copy()
            p[i] += sign * h
            pts.append(p)
    for i, j in combinations(range(n), 2):
        for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
            p = theta.copy()
            p[i] += si * h
            p[j] += sj * h
            pts.append(p)
    return pts


def derivatives(values: list[float], n: int, h: float):
    f0 = values[0]
    g = np.zeros(n)
    hess = np.zeros((n, n))
    for i in range(n):
        fp, fm = values[1 + 2 * i], values[2 + 2 * i]
        g[i] = (fp - fm) / (2 * h)
        hess[i, i] = (fp - 2 * f0 + fm) / (h * h)
    k = 1 + 2 * n
    for i, j in combinations(range(n), 2):
        fpp, fpm, fmp, fmm = values[k : k + 4]
        hess[i, j] = hess[j, i] = (fpp - fpm - fmp + fmm) / (4 * h * h)
        k += 4
    return f0, g, hess


def finite_differences(func, theta: np.ndarray, h: float = 1e-4):
    """(value, gradient, Hessian) of a cheap driver-side function by central differences."""
    return derivatives([func(p) for p in stencil(theta, h)], len(theta), h)


def minimise(
    evaluate,
    theta0,
    lower: float = -18.0,
    upper: float = 18.0,
    max_iter: int = 200,
    step_tol: float = 1e-10,
    max_step: float = 2.0,
    decrement_tol: float = 1e-15,
) -> NewtonResult:
    """Minimise from ``theta0`` within ``[lower, upper]`` per coordinate.

    Steps solve a Levenberg-damped Newton system on the eigenvalues of the
    Hessian (made positive), are capped at ``max_step``, and are accepted only
    when the value does not rise. Coordinates at a bound with the gradient
    pointing outwards are held.
    """
    theta = np.clip(np.asarray(theta0, dtype=float), lower, upper)
    n = len(theta)
    f0, g, hess = evaluate(theta)
    if not np.isfinite(f0):
        raise ValueError("objective is not finite at the starting point")
    lam = 1e-6
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        free = ~(((theta <= lower) & (g > 0)) | ((theta >= upper) & (g < 0)))
        step = np.zeros(n)
        if free.any():
            hf = hess[np.ix_(free, free)]
            w, v = np.linalg.eigh(hf)
            scale = max(np.abs(w).max(), 1e-12)
            w = np.maximum(np.abs(w), 1e-10 * scale) + lam * scale
            step[free] = -(v @ ((v.T @ g[free]) / w))
        # Newton decrement: the improvement a full step would still bring.
        if lam <= 1e-3 and -float(g @ step) < decrement_tol * max(1.0, abs(f0)):
            converged = True
            break
        size = np.abs(step).max()
        if size > max_step:
            step *= max_step / size
        new = np.clip(theta + step, lower, upper)
        moved = np.abs(new - theta).max()
        if moved < step_tol:
            converged = True
            break
        f_new, g_new, h_new = evaluate(new)
        if np.isfinite(f_new) and f_new <= f0:
            theta, f0, g, hess = new, f_new, g_new, h_new
            lam = max(lam / 10.0, 1e-12)
        else:
            lam *= 10.0
            if lam > 1e12:
                break
    if not converged:
        # A rejected step of almost no length means that no better point can be told apart.
        free = ~(((theta <= lower) & (g > 0)) | ((theta >= upper) & (g < 0)))
        if np.abs(g[free]).max(initial=0.0) > 1e-6 * max(1.0, abs(f0)):
            raise RuntimeError(f"the fit did not converge in {it} steps: parameters {np.exp(theta)}, gradient {g}")
        converged = True
    at_bound = bool(((theta <= lower) | (theta >= upper)).any())
    return NewtonResult(theta, float(f0), it, converged, at_bound)
