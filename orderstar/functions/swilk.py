"""Shapiro-Wilk W and its p-value by Royston's approximation (Applied Statistics AS R94, 1995).

A per-group helper for samples of 3 to 5000 values; it runs inside
``applyInPandas`` on groups whose size is bounded by the sampling step.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_N01 = NormalDist()

# Polynomial coefficients of Royston's approximations (AS R94), lowest power first.
C1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
C3 = [0.544, -0.39978, 0.025054, -6.714e-4]
C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
C6 = [-0.4803, -0.082676, 0.0030302]
G = [-2.273, 0.459]


def _poly(coef, x):
    return sum(c * x ** i for i, c in enumerate(coef))


def coefficients(n: int) -> np.ndarray:
    """The n antisymmetric Shapiro-Wilk coefficients, ascending with the sorted sample."""
    half = n // 2
    if n == 3:
        upper = np.array([math.sqrt(0.5)])
    else:
        m = np.array([-_N01.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, half + 1)])
        summ2 = 2.0 * float(np.sum(m ** 2))
        ssumm2 = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(n)
        a1 = _poly(C1, rsn) + m[0] / ssumm2
        if n > 5:
            a2 = _poly(C2, rsn) + m[1] / ssumm2
            fac = math.sqrt((summ2 - 2 * m[0] ** 2 - 2 * m[1] ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
            upper = m / fac
            upper[0], upper[1] = a1, a2
        else:
            fac = math.sqrt((summ2 - 2 * m[0] ** 2) / (1 - 2 * a1 ** 2))
            upper = m / fac
            upper[0] = a1
    full = np.zeros(n)
    full[n - half:] = upper[::-1]
    full[:half] = -upper
    return full


def shapiro_wilk(values) -> tuple[float | None, float | None]:
    """(W, p) for a sample; (None, None) below 3 values, above 5000, or when all are equal."""
    x = np.sort(np.asarray(values, dtype=float))
    n = x.size
    if n < 3 or n > 5000 or x[-1] - x[0] <= 0:
        return None, None
    a = coefficients(n)
    xc = x - x.mean()
    w = float(np.dot(a, x) ** 2 / (np.dot(a, a) * np.dot(xc, xc)))
    w = min(w, 1.0)
    if n == 3:
        p = max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
        return w, p
    w1 = 1.0 - w
    if w1 <= 0:
        return w, 1.0
    y = math.log(w1)
    if n <= 11:
        gamma = _poly(G, n)
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y)
        mean = _poly(C3, n)
        sd = math.exp(_poly(C4, n))
    else:
        ln = math.log(n)
        mean = _poly(C5, ln)
        sd = math.exp(_poly(C6, ln))
    p = 1.0 - NormalDist(mean, sd).cdf(y)
    return w, p


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution: Q(df/2, x/2), the regularised gamma."""
    if x is None or df <= 0:
        return None
    if x <= 0:
        return 1.0
    return _gamma_q(df / 2.0, x / 2.0)


def _gamma_q(a: float, x: float) -> float:
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    # continued fraction (modified Lentz)
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h
