"""Joins against small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a lookup table is not broadcast but shuffled like any
# other join side.
BROADCAST_MAX_ROWS = 2_000_000


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with a lookup table, broadcasting the lookup only after
    counting it (one small job) and finding it within ``max_rows``;
    otherwise the join is left to the planner (sort-merge, AQE may still
    switch to broadcast at run time from measured sizes)."""
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
