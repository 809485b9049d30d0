"""Exact quantiles (linear interpolation between order statistics) and the
IQR outlier rules built on them.

Spark's ``percentile`` aggregate is exact and interpolates at position
``p * (n - 1)``, the same rule as the "type 7" definition. Its buffer is a
map from distinct value to count, so partial aggregation keeps the shuffle
small for count and rating columns (few distinct values). For continuous
columns at very large scale, ``approx_percentile`` with an explicit accuracy
is the bounded alternative; see ``approx_quantiles``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantiles(df: DataFrame, col: str, probs: list[float],
              where: Column | None = None) -> list[float | None]:
    """Exact type-7 quantiles of one column as Python floats (one small job).

    Nulls are ignored; an empty input gives ``None`` for every probability.
    """
    x = F.col(col) if where is None else F.when(where, F.col(col))
    row = df.agg(F.percentile(x.cast("double"), F.lit(probs)).alias("q")).first()
    values = row["q"] if row is not None else None
    if values is None:
        return [None] * len(probs)
    return [float(v) if v is not None else None for v in values]


def quartiles_many(df: DataFrame, cols: list[str],
                   where: dict[str, Column] | None = None) -> dict[str, tuple]:
    """Q1 and Q3 of several columns in one pass over ``df``."""
    where = where or {}
    exprs = []
    for c in cols:
        x = F.col(c).cast("double")
        if c in where:
            x = F.when(where[c], x)
        exprs.append(F.percentile(x, F.lit([0.25, 0.75])).alias(c))
    row = df.agg(*exprs).first()
    out = {}
    for c in cols:
        q = row[c] if row is not None else None
        out[c] = (None, None) if q is None else (float(q[0]), float(q[1]))
    return out


def iqr_flags(df: DataFrame, cols: list[str], k: float = 1.5, side: str = "both",
              positive_only: bool = False, prefix: str = "outlier_",
              quartiles_from: DataFrame | None = None) -> DataFrame:
    """Add ``<prefix><col>`` = 1 outside the k*IQR fences, 0 inside, null
    where the value is null.

    ``side="upper"`` checks only the upper fence. ``positive_only`` takes the
    quartiles over values > 0 (burst detection on activity counts). A value
    exactly on a fence is not an outlier. The quartiles are scalars computed
    in one aggregate and inlined as literals, so the flagging pass is a
    narrow projection with no join. ``quartiles_from`` names a frame with
    the same values of ``cols`` that is cheaper to read (fewer columns).
    """
    where = {c: F.col(c) > 0 for c in cols} if positive_only else None
    qs = quartiles_many(df if quartiles_from is None else quartiles_from, cols, where)
    out = df
    for c in cols:
        q1, q3 = qs[c]
        x = F.col(c)
        if q1 is None:
            flag = F.when(x.isNotNull(), F.lit(0))
        else:
            iqr = q3 - q1
            lo, hi = q1 - k * iqr, q3 + k * iqr
            test = (x > F.lit(hi)) if side == "upper" else ((x < F.lit(lo)) | (x > F.lit(hi)))
            flag = F.when(x.isNull(), F.lit(None)).when(test, 1).otherwise(0)
        out = out.withColumn(prefix + c, flag.cast("int"))
    return out


def approx_quantiles(df: DataFrame, by: list[str], col: str, probs: list[float],
                     names: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group with rank error at most n/accuracy.

    Backed by ``percentile_approx`` (a Greenwald-Khanna style summary merged
    across partitions), so memory per group is bounded by ``accuracy``, not
    by the number of rows, and a hot group does not blow up one task.
    """
    q = F.percentile_approx(F.col(col).cast("double"), probs, accuracy)
    agg = df.groupBy(*by).agg(q.alias("_q"), F.count(F.lit(1)).alias("_n"))
    return agg.select(*by, F.col("_n"),
                      *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
