"""Least-squares and logistic regression by distributed normal equations.

Each fit reads the data once per pass with one aggregate of sums of cross
products (p x p, p = number of terms); only that small matrix reaches the
driver, where the p x p system is solved. Rows never leave the executors.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.functions.distributions import normal_two_sided_p, t_two_sided_p

INTERCEPT = "(Intercept)"


def _design(xs: list[str]) -> list[Column]:
    return [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]


def cross_products(df: DataFrame, y: str, xs: list[str], weight: Column | None = None,
                   response: Column | None = None):
    """(X'WX, X'Wz, z'Wz, n) with an intercept column, z = ``response`` or y."""
    cols = _design(xs)
    z = response if response is not None else F.col(y).cast("double")
    w = weight if weight is not None else F.lit(1.0)
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(w * z * z).alias("zz")]
    for i in range(k):
        aggs.append(F.sum(w * cols[i] * z).alias(f"xz{i}"))
        for j in range(i, k):
            aggs.append(F.sum(w * cols[i] * cols[j]).alias(f"xx{i}_{j}"))
    row = df.agg(*aggs).first()
    xtx = np.zeros((k, k))
    xtz = np.zeros(k)
    for i in range(k):
        xtz[i] = row[f"xz{i}"] or 0.0
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}_{j}"] or 0.0
    return xtx, xtz, float(row["zz"] or 0.0), int(row["n"])


def ols_fit(df: DataFrame, y: str, xs: list[str]) -> dict:
    """Least squares of y on xs with intercept over rows without nulls."""
    d = df.filter(F.col(y).isNotNull())
    for x in xs:
        d = d.filter(F.col(x).isNotNull())
    xtx, xty, yy, n = cross_products(d, y, xs)
    inv = np.linalg.pinv(xtx)
    beta = inv @ xty
    rss = max(yy - float(beta @ xty), 0.0)
    dof = n - len(beta)
    s2 = rss / dof if dof > 0 else float("nan")
    se = np.sqrt(np.maximum(np.diag(inv) * s2, 0.0))
    ybar = (xty[0] / n) if n else float("nan")
    tss = yy - n * ybar * ybar
    return {"terms": [INTERCEPT, *xs], "beta": beta, "se": se, "df": dof, "n": n,
            "r2": 1 - rss / tss if tss > 0 else float("nan"), "rss": rss}


def ols_table(spark: SparkSession, df: DataFrame, y: str, xs: list[str]) -> DataFrame:
    """term, estimate, std_error, t_value, p_value (Student t, n - p df)."""
    fit = ols_fit(df, y, xs)
    rows = []
    for term, b, se in zip(fit["terms"], fit["beta"], fit["se"]):
        t = float(b / se) if se > 0 else None
        rows.append((term, float(b), float(se),
                     t, t_two_sided_p(t, float(fit["df"])) if t is not None else None))
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, t_value double, p_value double")


def logit_fit(df: DataFrame, y: str, xs: list[str], max_iter: int = 25,
              tol: float = 1e-8) -> dict:
    """Binomial logit of 0/1 ``y`` on xs with intercept by iteratively
    reweighted least squares; one aggregate pass per iteration.

    Returns terms, beta, se (from the inverse information), deviance, n,
    aic and whether it converged. Columns that are exactly collinear get
    a pseudo-inverse solution and null standard errors.
    """
    d = df.filter(F.col(y).isNotNull())
    for x in xs:
        d = d.filter(F.col(x).isNotNull())
    k = len(xs) + 1
    beta = np.zeros(k)
    cols = _design(xs)
    converged = False
    dev_old = None
    xtwx = np.eye(k)
    n = 0
    for _ in range(max_iter):
        eta = F.lit(float(beta[0]))
        for b, c in zip(beta[1:], cols[1:]):
            eta = eta + F.lit(float(b)) * c
        mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        mu = F.least(F.greatest(mu, F.lit(1e-12)), F.lit(1 - 1e-12))
        w = mu * (F.lit(1.0) - mu)
        yv = F.col(y).cast("double")
        z = eta + (yv - mu) / w
        xtwx, xtwz, _, n = cross_products(d, y, xs, weight=w, response=z)
        new = np.linalg.pinv(xtwx) @ xtwz
        dev = _deviance(d, y, xs, new)
        beta = new
        if dev_old is not None and abs(dev - dev_old) / (abs(dev) + 0.1) < tol:
            converged = True
            break
        dev_old = dev
    # Information at the final estimate.
    eta = F.lit(float(beta[0]))
    for b, c in zip(beta[1:], cols[1:]):
        eta = eta + F.lit(float(b)) * c
    mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    xtwx, _, _, n = cross_products(d, y, xs, weight=mu * (F.lit(1.0) - mu),
                                   response=F.lit(0.0))
    rank = np.linalg.matrix_rank(xtwx)
    inv = np.linalg.pinv(xtwx)
    se = np.sqrt(np.maximum(np.diag(inv), 0.0)) if rank == k else np.full(k, np.nan)
    return {"terms": [INTERCEPT, *xs], "beta": beta, "se": se, "deviance": dev,
            "n": n, "aic": dev + 2 * k, "converged": converged}


def _deviance(d: DataFrame, y: str, xs: list[str], beta) -> float:
    eta = F.lit(float(beta[0]))
    for b, x in zip(beta[1:], xs):
        eta = eta + F.lit(float(b)) * F.col(x).cast("double")
    yv = F.col(y).cast("double")
    # log(1 + exp(eta)) computed stably.
    softplus = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))
    ll = yv * eta - softplus
    row = d.agg(F.sum(ll).alias("ll")).first()
    return -2.0 * float(row["ll"] or 0.0)


def logit_table(spark: SparkSession, fit: dict) -> DataFrame:
    """term, estimate, std_error, z_value, p_value, odds_ratio."""
    rows = []
    for term, b, se in zip(fit["terms"], fit["beta"], fit["se"]):
        ok = se is not None and not math.isnan(se) and se > 0
        zv = float(b / se) if ok else None
        rows.append((term, float(b), float(se) if ok else None, zv,
                     normal_two_sided_p(zv) if zv is not None else None,
                     float(math.exp(b)) if b < 700 else None))
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, z_value double, "
              "p_value double, odds_ratio double")
