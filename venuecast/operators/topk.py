"""Top-k rows per group without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    tiebreak: list[str], salt_buckets: int = 64,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (then ``tiebreak``
    ascending), numbered 1..k in ``rank_col``.

    Two rounds: rows are first spread over ``salt_buckets`` sub-groups by a
    hash of the tie-break columns and each sub-group keeps its own top k;
    the final ranking then sorts at most ``salt_buckets * k`` rows per group.
    A group holding most of the rows is thus split across many tasks.
    """
    full = [*order, *[F.col(c).asc() for c in tiebreak]]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in tiebreak]), F.lit(salt_buckets))
    first = (df.withColumn("_salt", salt)
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy(*group, "_salt").orderBy(*full)))
             .filter(F.col("_r") <= k).drop("_salt", "_r"))
    return (first.withColumn(rank_col, F.row_number().over(
                Window.partitionBy(*group).orderBy(*full)))
            .filter(F.col(rank_col) <= k))
