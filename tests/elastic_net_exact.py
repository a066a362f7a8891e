"""A small exact solver of the elastic-net objective, used to check the Spark fit.

Minimises ||y - Xw - b||^2 / (2n) + a*r*||w||_1 + a*(1-r)*||w||^2 / 2 by
cyclic coordinate descent on centred data until the coefficients stop moving.
"""

from __future__ import annotations

import numpy as np


def elastic_net(X: np.ndarray, y: np.ndarray, alpha: float, l1_ratio: float, tol: float = 1e-13, max_iter: int = 200000):
    n, p = X.shape
    xm, ym = X.mean(axis=0), y.mean()
    Xc, yc = X - xm, y - ym
    col_sq = (Xc**2).sum(axis=0) / n
    w = np.zeros(p)
    r = yc.copy()
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(p):
            old = w[j]
            rho = Xc[:, j] @ r / n + col_sq[j] * old
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (col_sq[j] + l2)
            if new != old:
                r -= Xc[:, j] * (new - old)
                w[j] = new
                biggest = max(biggest, abs(new - old))
        if biggest < tol:
            break
    return w, ym - xm @ w
