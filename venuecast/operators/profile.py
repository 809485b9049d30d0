"""Profiling operators: null profiles, duplicate-key audits, histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """``variable, n_missing, share_missing`` for each column, long form.

    One aggregate pass computes every count; the wide result row is turned
    into long form with ``stack`` so no per-column job is run.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', _m{i}" for i, c in enumerate(cols))
    long = wide.selectExpr("_n", f"stack({len(cols)}, {pairs}) AS (variable, n_missing)")
    return long.select(
        "variable",
        F.col("n_missing").cast("bigint").alias("n_missing"),
        F.try_divide(F.col("n_missing").cast("double"), F.col("_n")).alias("share_missing"),
    )


def key_audit(df: DataFrame, keys: list[Column | str], source: str) -> DataFrame:
    """One row: input rows, distinct keys, keys seen more than once and the
    rows beyond one per key. One shuffle on the key (partial counts first)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(
        F.sum("_c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
        F.count_if(F.col("_c") > 1).cast("bigint").alias("n_dup_keys"),
    ).select(F.lit(source).alias("source"),
             F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
             "n_keys", "n_dup_keys",
             (F.coalesce("n_rows", F.lit(0)) - F.col("n_keys")).cast("bigint").alias("n_extra_rows"))


def equal_width_histogram(df: DataFrame, col: str, lo: float, hi: float,
                          bins: int, spark) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [lo, hi]; the last bin is
    closed on the right; values outside are left out; empty bins appear with
    n = 0. The bin table is generated with ``spark.range`` (bounded by
    ``bins``) and joined to the grouped counts."""
    width = (hi - lo) / bins
    x = F.col(col).cast("double")
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = (df.filter(x.isNotNull() & (x >= lo) & (x <= hi))
              .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.withColumns({
        "lo": F.lit(lo) + (F.col("bin") - 1) * F.lit(width),
        "hi": F.lit(lo) + F.col("bin") * F.lit(width),
    })
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
