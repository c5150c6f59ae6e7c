"""Local regression on the sums per distinct value.

One Spark aggregate reduces the rows to a count and sums per distinct value of
``x``.  The callers smooth over dates and over rates of three decimals, which
take a few thousand values however many rows there are, so what reaches the
driver is bounded by the calendar or by the rounding.  The local fits run on
that small table: at each point, a tricube-weighted line (or quadratic) over
the nearest ``span`` share of the rows (Cleveland, 1979).  The additive model
alternates such a smooth with a linear term until both settle (backfitting;
Hastie and Tibshirani, 1986).  New values are scored by linear interpolation
between the fitted points in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Decimals that rates are rounded to before smoothing; the sources store three.
DECIMALS = 3


def loess_matrix(x: np.ndarray, w: np.ndarray, at: np.ndarray, span: float = 0.75, degree: int = 2) -> np.ndarray:
    """The local polynomial fits at ``at`` as a matrix that maps means at ``x`` (with weights ``w``) to fits."""
    rows = np.zeros((len(at), len(x)))
    for i, x0 in enumerate(at):
        d = np.abs(x - x0)
        order = np.argsort(d, kind="stable")
        reach = np.searchsorted(np.cumsum(w[order]), span * w.sum())
        h = max(d[order][min(reach, len(order) - 1)], 1e-12) * (1 + 1e-9)
        near = np.flatnonzero(d < h)
        kernel = (1 - (d[near] / h) ** 3) ** 3 * w[near]
        design = np.vander((x[near] - x0) / h, degree + 1, increasing=True)
        weighted = design * kernel[:, None]
        rows[i, near] = np.linalg.pinv(design.T @ weighted)[0] @ weighted.T
    return rows


@dataclass
class AdditiveLoess:
    intercept: float
    slope: float            # coefficient of the linear term
    grid: np.ndarray        # x values of the smooth
    smooth: np.ndarray      # centred smooth at the grid
    iterations: int


def fit_additive_loess(df: DataFrame, target: str, smooth_col: str, linear_col: str, span: float = 0.5,
                       degree: int = 1) -> AdditiveLoess:
    """``y = a + b * linear + f(smooth)`` by backfitting on the sums per pair of values.

    The linear column is expected to take few values (such as a 0/1 flag).
    """
    sums = (df.groupBy(F.round(F.col(smooth_col).cast("double"), DECIMALS).alias("x"),
                       F.col(linear_col).cast("double").alias("z"))
            .agg(F.count("*").cast("double").alias("n"), F.sum(F.col(target).cast("double")).alias("sy"))
            .dropna().orderBy("x", "z").toPandas())  # one row per rounded rate and flag
    return backfit(*(sums[c].to_numpy(float) for c in ("x", "n", "sy", "z")), span, degree)


def backfit(x: np.ndarray, n: np.ndarray, sy: np.ndarray, z: np.ndarray, span: float = 0.5, degree: int = 1,
            max_iter: int = 50, tol: float = 1e-8) -> AdditiveLoess:
    """Backfitting over a bounded table of (x, weight, sum of y, linear value) rows."""
    grid, inverse = np.unique(x, return_inverse=True)
    n_grid = np.bincount(inverse, weights=n)
    smoother = loess_matrix(grid, n_grid, grid, span, degree)
    a, b = float(sy.sum() / n.sum()), 0.0
    f = np.zeros(len(grid))
    it = 0
    for it in range(1, max_iter + 1):
        # smooth the partial residual y - a - b z, per grid point
        part = np.bincount(inverse, weights=sy - n * (a + b * z)) / n_grid
        f_new = smoother @ part
        f_new -= np.sum(f_new * n_grid) / n_grid.sum()
        # weighted least squares of y - f on [1, z]
        r_sum = sy - n * f_new[inverse]
        sw, swz, swzz = n.sum(), (n * z).sum(), (n * z * z).sum()
        sr, srz = r_sum.sum(), (r_sum * z).sum()
        det = sw * swzz - swz * swz
        if abs(det) > 1e-12:
            b_new = (sw * srz - swz * sr) / det
            a_new = (sr - b_new * swz) / sw
        else:
            b_new, a_new = 0.0, sr / sw
        change = max(np.max(np.abs(f_new - f)) if len(f) else 0.0, abs(a_new - a), abs(b_new - b))
        f, a, b = f_new, a_new, b_new
        if change < tol:
            break
    return AdditiveLoess(intercept=a, slope=b, grid=grid, smooth=f, iterations=it)


def interpolate_udf(grid: np.ndarray, values: np.ndarray):
    """A pandas UDF mapping x to the piecewise-linear interpolation of ``values`` over ``grid``."""
    gx = np.asarray(grid, dtype=float)
    gy = np.asarray(values, dtype=float)

    @F.pandas_udf(T.DoubleType())
    def interp(x: pd.Series) -> pd.Series:
        out = np.interp(x.to_numpy(dtype=float, na_value=np.nan), gx, gy)
        return pd.Series(np.where(np.isnan(x.to_numpy(dtype=float, na_value=np.nan)), np.nan, out))

    return interp


def additive_prediction(model: AdditiveLoess, smooth_col: str, linear_col: str) -> Column:
    f = interpolate_udf(model.grid, model.smooth)
    return F.lit(model.intercept) + F.lit(model.slope) * F.col(linear_col).cast("double") + f(F.col(smooth_col))


def trend(x: np.ndarray, n: np.ndarray, sy: np.ndarray, syy: np.ndarray, points: int = 80, span: float = 0.75,
          degree: int = 2, level: float = 0.95) -> pd.DataFrame:
    """Smoothed mean of ``y`` at ``points`` evenly spaced values of ``x``, with a confidence band.

    ``n``, ``sy`` and ``syy`` hold the count and the sums of ``y`` and its square
    per distinct ``x``.  Fits at ``x`` itself, which only the residual variance
    needs, are interpolated between the points.
    """
    if len(x) == 0:
        return pd.DataFrame({"x": [], "fit": [], "lo": [], "hi": []})
    at = np.linspace(x.min(), x.max(), points)
    rows = loess_matrix(x, n, at, span, degree)
    fit, norm = rows @ (sy / n), np.sqrt((rows ** 2 / n).sum(axis=1))
    fit_x, norm_x = np.interp(x, at, fit), np.interp(x, at, norm)
    rss = float(np.sum(syy - 2 * fit_x * sy + n * fit_x ** 2))
    sigma = np.sqrt(max(rss, 0.0) / max(n.sum() - np.sum(norm_x ** 2 * n), 1.0))
    half = NormalDist().inv_cdf(0.5 + level / 2) * sigma * norm
    return pd.DataFrame({"x": at, "fit": fit, "lo": fit - half, "hi": fit + half})
