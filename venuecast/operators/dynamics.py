"""Per-entity ordered features: lags, trailing means, running totals, runs.

All windows are partitioned by the entity and ordered by date. They run on
entity-day tables (one row per entity and active day), so the rows of one
window partition are bounded by the calendar span, even for a venue that
holds a large share of the raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def entity_window(entity: str, order: str):
    return Window.partitionBy(entity).orderBy(order)


def lag_filled(col: str, w, n: int = 1, fill: float = 0.0) -> Column:
    """Value ``n`` observed rows back; ``fill`` where no such row exists."""
    return F.coalesce(F.lag(F.col(col), n).over(w).cast("double"), F.lit(fill))


def trailing_mean_full(col: str, w, n: int = 7, fill: float = 0.0) -> Column:
    """Mean of the ``n`` preceding rows (current row excluded); ``fill``
    unless all ``n`` preceding rows exist."""
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(F.col(col)).over(frame) == n,
                  F.avg(F.col(col)).over(frame)).otherwise(F.lit(fill)).cast("double")


def trailing_mean_partial(col: str, w, n: int = 7) -> Column:
    """Mean over the current and up to ``n - 1`` preceding rows."""
    return F.avg(F.col(col)).over(w.rowsBetween(-(n - 1), 0))


def running_sum(col: str, w) -> Column:
    return F.sum(F.col(col)).over(w.rowsBetween(Window.unboundedPreceding, 0))


def run_lengths(df: DataFrame, entity: str, order: str, state: Column) -> DataFrame:
    """Maximal runs of consecutive rows (per entity, in ``order``) with the
    same ``state``: entity, run id, state, run length.

    Gaps-and-islands: a change flag against the previous row, its running
    sum as the island id, then a grouped count.
    """
    w = entity_window(entity, order)
    s = df.select(entity, order, state.alias("_state"))
    changed = F.when(F.lag("_state").over(w).isNull()
                     | (F.lag("_state").over(w) != F.col("_state")), 1).otherwise(0)
    s = s.withColumn("_chg", changed)
    s = s.withColumn("_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return s.groupBy(entity, "_run", "_state").agg(F.count(F.lit(1)).alias("run_length"))
