"""Average-tie ranks and rank-sum scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def average_rank(col: str, descending: bool = False):
    """Rank with ties given the mean of the positions they occupy; nulls last.

    The window has no partition key, so it is meant for frames with one row
    per group of an earlier aggregate (cities, models, variables), whose
    size is bounded by the number of groups, not by the data.
    """
    order = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    pos = F.rank().over(Window.orderBy(order))
    ties = F.count(F.lit(1)).over(Window.partitionBy(F.col(col)))
    return (pos + (ties - 1) / 2.0).cast("double")


def rank_score(df: DataFrame, spec: dict[str, tuple[str, bool]],
               total: str = "final_score") -> DataFrame:
    """Add one average-tie rank per ``{out_name: (column, descending)}`` and
    their sum as ``total``."""
    out = df
    for name, (col, desc) in spec.items():
        out = out.withColumn(name, average_rank(col, desc))
    s = None
    for name in spec:
        s = F.col(name) if s is None else s + F.col(name)
    return out.withColumn(total, s)
