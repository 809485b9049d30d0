"""Tail probabilities and quantiles of the normal and Student t
distributions, as plain Python and as Arrow-batched Column functions.

They are applied to small results (one row per test or coefficient), after
the statistics themselves were aggregated on Spark.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def beta_regularized(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """P(|T| >= |t|) for Student t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    return beta_regularized(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(p: float, df: float) -> float | None:
    """The p-quantile of Student t (bisection on the two-sided tail)."""
    if df is None or math.isnan(df) or df <= 0:
        return None
    if p == 0.5:
        return 0.0
    tail = 2.0 * min(p, 1.0 - p)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > tail:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, df) > tail:
            lo = mid
        else:
            hi = mid
    q = (lo + hi) / 2.0
    return q if p > 0.5 else -q


def normal_two_sided_p(z: float | None) -> float | None:
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def _nullable(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


@pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_p(_nullable(a), _nullable(b)) for a, b in zip(t, df)],
                     dtype="float64")


@pandas_udf(DoubleType())
def _t_q_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_quantile(float(a), _nullable(b)) if _nullable(b) is not None else None
                      for a, b in zip(p, df)], dtype="float64")


@pandas_udf(DoubleType())
def _z_p_udf(z: pd.Series) -> pd.Series:
    return pd.Series([normal_two_sided_p(_nullable(a)) for a in z], dtype="float64")


def t_p_value(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value as a Column."""
    return _t_p_udf(t.cast("double"), df.cast("double"))


def t_critical(p: float, df: Column) -> Column:
    """Student t quantile at probability ``p`` as a Column."""
    return _t_q_udf(F.lit(float(p)), df.cast("double"))


def z_p_value(z: Column) -> Column:
    """Two-sided standard normal p-value as a Column."""
    return _z_p_udf(z.cast("double"))
