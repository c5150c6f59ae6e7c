"""Linear epsilon-insensitive support-vector regression in the primal.

Minimises ``0.5*|w|^2 + C * sum(max(0, |y - w.x - b| - eps))`` on
standardised features and target.  Rows that agree in features (rates cut to
their decimals) and target are one weighted point, so a fit needs memory for the
distinct values only, however many rows there are.  Spark collapses the rows and
runs one fit per group side by side, for example the replicates of a bootstrap.

The hinge is replaced by a Huber-like smooth version of width ``delta`` (quadratic
for the first ``delta`` past the tube, linear after), which has a gradient and
Hessian; damped Newton steps find its minimum for each of a falling row of
``delta``, each fit starting from the one before (Chapelle, 2007).  The smoothed
loss lies below the exact one by at most ``delta / 2`` a row, which bounds the gap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Widths of the smoothed part of the loss.  Small ratios keep each start close to its minimum.
WIDTHS = tuple(0.1 / 4 ** i for i in range(11))
#: Decimals that features are cut to before equal rows are collapsed; the sources store rates of three.
DECIMALS = 3


@dataclass
class SvrFit:
    coefficients: np.ndarray      # intercept first, in original units
    standardised: np.ndarray      # (w..., b) on standardised data


def smoothed(theta: np.ndarray, z: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float, epsilon: float,
             delta: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Smoothed objective, gradient and Hessian; the last column of ``z`` is 1 and its parameter is not penalised."""
    left = y - z @ theta
    past = np.abs(left) - epsilon
    near, far = (past > 0) & (past <= delta), past > delta
    loss = np.where(near, past ** 2 / (2 * delta), 0) + np.where(far, past - delta / 2, 0)
    slope = (np.where(near, past / delta, 0) + far) * np.sign(left)
    free = np.append(np.ones(len(theta) - 1), 0)
    bend = z[near]
    return (0.5 * free @ theta ** 2 + cost * weight @ loss, free * theta - cost * z.T @ (weight * slope),
            np.diag(free) + cost / delta * bend.T @ (weight[near, None] * bend))


def minimise(z: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 1.0, epsilon: float = 0.1,
             widths: Sequence[float] = WIDTHS) -> np.ndarray:
    """Newton steps, each as long as the objective falls along it; a width is done when nothing is gained any more."""
    theta = np.zeros(z.shape[1])
    for delta in widths:
        at = lambda length: smoothed(theta - length * step, z, y, weight, cost, epsilon, delta)
        step = np.zeros_like(theta)
        value, gradient, hessian = at(0)
        while True:
            step = np.linalg.solve(hessian + 1e-9 * weight.sum() * np.eye(len(theta)), gradient)
            low, high = 0.0, 1.0
            while at(high)[1] @ step > 0 and high < 1e12:
                low, high = high, 2 * high
            while high - low > 1e-3 * high and high > 1e-15:
                middle = (low + high) / 2
                low, high = (middle, high) if at(middle)[1] @ step > 0 else (low, middle)
            length = low or high
            reached = at(length)
            if not reached[0] < value - 1e-13 * abs(value):
                break
            theta, (value, gradient, hessian) = theta - length * step, reached
    return theta


def fit_linear_svr_groups(df: DataFrame, features: Sequence[str], target: str, cost: float = 1.0, epsilon: float = 0.1,
                          weight: str | None = None, group: str | None = None, decimals: int = DECIMALS) -> dict:
    """One :class:`SvrFit` per value of ``group`` (an integer column; key ``None`` without one)."""
    features, k = list(features), len(features)

    def fit(points: pd.DataFrame) -> pd.DataFrame:
        w = points["w"].to_numpy(float)
        x = points[[*features, target]].to_numpy(float)
        mean = w @ x / w.sum()
        sd = np.sqrt(w @ (x - mean) ** 2 / max(w.sum() - 1, 1))
        sd[sd == 0] = 1
        z = (x - mean) / sd
        theta = minimise(np.column_stack([z[:, :k], np.ones(len(z))]), z[:, k], w, cost, epsilon)
        slopes = sd[k] * theta[:k] / sd[:k]
        intercept = mean[k] + sd[k] * theta[k] - slopes @ mean[:k]
        return pd.DataFrame({"own": [points["own"].iloc[0]], "coefficients": [[intercept, *slopes]], "standardised": [theta.tolist()]})

    own = F.col(group).cast("long") if group else F.lit(0).cast("long")
    rows = df.select(own.alias("own"), *(F.round(F.col(f).cast("double"), decimals).alias(f) for f in features),
                     F.col(target).cast("double").alias(target), (F.col(weight) if weight else F.lit(1)).cast("double").alias("w"))
    points = rows.where("w > 0").groupBy("own", *features, target).agg(F.sum("w").alias("w"))
    # One row per group comes back.
    found = points.groupBy("own").applyInPandas(fit, "own long, coefficients array<double>, standardised array<double>").collect()
    return {r["own"] if group else None: SvrFit(np.array(r["coefficients"]), np.array(r["standardised"])) for r in found}


def fit_linear_svr(df: DataFrame, features: Sequence[str], target: str, cost: float = 1.0, epsilon: float = 0.1,
                   weight: str | None = None) -> SvrFit:
    """A single fit over all rows of ``df``."""
    return fit_linear_svr_groups(df, features, target, cost, epsilon, weight)[None]
