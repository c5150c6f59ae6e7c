"""Linear regressors fitted from aggregated moments.

Least squares needs only the Gram matrix ``X'WX`` and ``X'Wy``: one
aggregate (grouped by replicate when several fits share the pass) produces
them, and the driver solves a system as small as the number of features.
Any number of rows therefore costs one scan, and twenty-five bootstrap fits
cost the same scan as one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "(Intercept)"


def gram_aggregates(features: Sequence[str], target: str, weight: Column | None = None) -> list[Column]:
    """Sums of w, w*x_i, w*x_i*x_j, w*y and w*x_i*y (with x_0 = 1)."""
    w = F.lit(1.0) if weight is None else weight.cast("double")
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    aggs = []
    k = len(xs)
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(w * xs[i] * xs[j]).alias(f"_xx_{i}_{j}"))
        aggs.append(F.sum(w * xs[i] * y).alias(f"_xy_{i}"))
    return aggs


def solve_gram(row, n_features: int) -> np.ndarray | None:
    """Coefficients (intercept first) from one row of :func:`gram_aggregates`; None if singular."""
    k = n_features + 1
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            v = row[f"_xx_{i}_{j}"]
            if v is None:
                return None
            xtx[i, j] = xtx[j, i] = v
        xty[i] = row[f"_xy_{i}"]
    if np.linalg.matrix_rank(xtx) < k:
        return None
    return np.linalg.solve(xtx, xty)


def least_squares(df: DataFrame, features: Sequence[str], target: str) -> np.ndarray | None:
    """Ordinary least squares with an intercept; None when the design is singular."""
    row = df.agg(*gram_aggregates(features, target)).first()
    return solve_gram(row, len(features))


def coefficient_rows(spark, features: Sequence[str], beta: np.ndarray | None) -> DataFrame:
    from effectlab.session import literal_rows
    terms = [INTERCEPT] + list(features)
    values = [None] * len(terms) if beta is None else [float(b) for b in beta]
    return literal_rows(spark, list(zip(terms, values)), "term string, estimate double")


def glm_gaussian(df: DataFrame, features: Sequence[str], target: str, weight: str | None = None) -> np.ndarray | None:
    """Gaussian GLM with identity link, fitted by MLlib (iteratively reweighted least squares).

    None when the design is singular, as for least squares.
    """
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    if solve_gram(df.agg(*gram_aggregates(features, target, w)).first(), len(features)) is None:
        return None
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    data = assembler.transform(df.select(*[F.col(f).cast("double").alias(f) for f in features],
                                         F.col(target).cast("double").alias("_label"), w.alias("_weight")))
    glm = GeneralizedLinearRegression(family="gaussian", link="identity", featuresCol="_features",
                                      labelCol="_label", weightCol="_weight", fitIntercept=True, regParam=0.0)
    model = glm.fit(data)
    return np.array([model.intercept] + list(model.coefficients.toArray()))


def linear_prediction(beta: Sequence[float], columns: Sequence[str]) -> Column:
    """``beta[0] + sum(beta[i] * column_i)``: a native expression, no model object needed."""
    out = F.lit(float(beta[0]))
    for b, c in zip(beta[1:], columns):
        out = out + F.lit(float(b)) * F.col(c).cast("double")
    return out
