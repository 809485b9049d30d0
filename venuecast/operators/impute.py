"""Multiple imputation by chained equations with predictive mean matching.

Rows are dealt at random into blocks of some thousand, each kept as one matrix,
and several completed sets are carried side by side. For each column with gaps, a sweep

1. sums the products of all columns over the rows where this one was observed:
   one job, of which a few numbers per task reach the driver;
2. solves the least-squares model of the column on the others there, and draws
   coefficients around it, so that the sets differ as much as the fit is unsure;
3. gives each gap the observed value of a row with a close prediction: one of
   the few closest in its block, at random.

Step 3 needs no job of its own: it is done by the next job that reads the
blocks. They are stored once per sweep. All draws follow from the seed and the
place in a block, so a task that runs again gives the same values.

Imputed values are always observed values of the same column; observed cells
are never touched.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuecast.sources.tables import materialize, remove_path, scratch_path

# Rows among which a gap looks for its donors, on average.
BLOCK_ROWS = 20_000
# Keeps the equations solvable when columns depend on each other.
RIDGE = 1e-5


class Update(NamedTuple):
    """New values for the gaps of one column. Coefficients: one row per set,
    intercept first, 0 for the column itself; without them, any value goes."""

    column: int
    step: int
    fitted: np.ndarray | None = None
    drawn: np.ndarray | None = None


def nearest_donors(wanted: np.ndarray, offered: np.ndarray, donors: int, draw: np.random.Generator) -> np.ndarray:
    """For each wanted number, the index of one of the ``donors`` closest
    offered ones, at random. Where at least so many are equal and closest, each
    of them has the same chance."""
    order = np.argsort(offered, kind="stable")
    values, n = offered[order], min(donors, len(offered))
    nearest = np.clip(np.searchsorted(values, wanted), 0, len(values) - 1)
    nearest -= (nearest > 0) & (np.abs(wanted - values[nearest - 1]) < np.abs(wanted - values[nearest]))
    first, last = (np.searchsorted(values, values[nearest], side) for side in ("left", "right"))
    equal = first + (draw.random(len(wanted)) * (last - first)).astype(np.int64)
    around = np.clip(nearest - n, 0, max(0, len(values) - 2 * n - 1))[:, None] + np.arange(min(2 * n + 1, len(values)))
    closest = np.argsort(np.abs(values[around] - wanted[:, None]), axis=1, kind="stable")[:, :n]
    some = np.take_along_axis(around, closest, axis=1)[np.arange(len(wanted)), draw.integers(0, n, len(wanted))]
    return order[np.where(last - first >= donors, equal, some)]


def _fill(values: np.ndarray, gaps: np.ndarray, update: Update, spare: np.ndarray, donors: int, seed: list[int]) -> None:
    """Apply an update to ``values`` (set, row, column). ``spare`` has observed
    values for blocks without any."""
    empty, c = gaps[:, update.column], update.column
    if not empty.any():
        return
    for number, rows in enumerate(values):
        draw = np.random.default_rng([*seed, update.step, number])
        offered = rows[~empty, c]
        if not len(offered):
            rows[empty, c] = draw.choice(spare, empty.sum())
        elif update.fitted is None:
            rows[empty, c] = draw.choice(offered, empty.sum())
        else:
            known = rows[~empty] @ update.fitted[number, 1:] + update.fitted[number, 0]
            wanted = rows[empty] @ update.drawn[number, 1:] + update.drawn[number, 0]
            rows[empty, c] = offered[nearest_donors(wanted, known, donors, draw)]


def fit_column(products: np.ndarray, column: int, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares coefficients of a column on the others, and a draw from
    their distribution. ``products``: sums of products of 1 and all columns."""
    y, xs = column + 1, np.array([k for k in range(len(products)) if k != column + 1])
    inner = products[np.ix_(xs, xs)]
    scale = np.sqrt(np.maximum(np.diag(inner), 1e-300))
    size, axes = np.linalg.eigh(inner / np.outer(scale, scale) + RIDGE * np.eye(len(xs)))
    root = axes / np.sqrt(np.maximum(size, RIDGE)) / scale[:, None]
    best = root @ (root.T @ products[xs, y])
    left = max(0.0, products[y, y] - best @ (2 * products[xs, y] - inner @ best))
    spread = np.sqrt(left / draw.chisquare(max(1.0, products[0, 0] - len(xs))))
    out = np.zeros((2, len(products)))
    out[:, xs] = best, best + spread * (root @ draw.standard_normal(len(xs)))
    # The column itself has coefficient 0; the intercept comes first.
    return out[0], out[1]


def _blocks(df: DataFrame, key: str, cols: list[str], seed: int) -> DataFrame:
    """(block, keys, and an array per column), rows dealt at random by key."""
    blocks = 1 + df.count() // BLOCK_ROWS
    number = lambda c: F.col(c).cast("double")
    cells = [F.when(~F.isnan(number(c)), number(c)).alias(f"c{k}") for k, c in enumerate(cols)]
    block = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), F.lit(blocks))
    return (df.groupBy(block.alias("block")).agg(F.sort_array(F.collect_list(F.struct(F.col(key).alias("key"), *cells))).alias("rows"))
            .select("block", F.col("rows.key").alias("keys"), *[F.col(f"rows.c{k}") for k in range(len(cols))]))


def impute_sets(df: DataFrame, key: str, cols: list[str], sets: int = 5, sweeps: int = 20, seed: int = 123,
                donors: int = 5) -> DataFrame:
    """(key, set, *cols): ``sets`` completed versions of the columns, numbered
    from 1, which differ in the imputed cells.

    ``key`` has no repeats. NaN counts as missing. A column without any observed
    value stays null. A set is the same however many others are asked for."""
    spark, p = df.sparkSession, len(cols)
    run = scratch_path(spark, "impute")
    blocks = materialize(_blocks(df, key, cols, seed), f"{run}/blocks")

    def start(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                cells = np.stack([batch.column(2 + k)[row].values.to_numpy(zero_copy_only=False) for k in range(p)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), batch.column(1).slice(row, 1), pa.array([np.isnan(cells).tobytes()]),
                     pa.array([np.repeat(cells[None], sets, axis=0).tobytes()])], names=["block", "keys", "gaps", "cells"])

    kind = blocks.schema["keys"].dataType.simpleString()
    schema = f"block long, keys {kind}, gaps binary, cells binary"
    state, path = materialize(blocks.mapInArrow(start, schema), f"{run}/start"), f"{run}/start"
    counts = blocks.agg(*[F.sum(F.size(F.filter(f"c{k}", lambda x: x.isNotNull()))).alias(f"n{k}") for k in range(p)],
                        *[F.first(F.slice(F.filter(f"c{k}", lambda x: x.isNotNull()), 1, 100)).alias(f"s{k}") for k in range(p)],
                        *[F.max(F.array_max(f"c{k}")).alias(f"m{k}") for k in range(p)], F.sum(F.size("keys")).alias("n")).first()
    usable = np.array([bool(counts[f"n{k}"]) for k in range(p)])
    spare = [np.array(counts[f"s{k}"] or [counts[f"m{k}"]]) for k in range(p)]
    targets = [k for k in range(p) if 0 < (counts[f"n{k}"] or 0) < counts["n"]]

    def updated(block: int, gaps: bytes, cells: bytes, updates: list[Update]):
        empty = np.frombuffer(gaps, bool).reshape(-1, p)
        values = np.frombuffer(cells).reshape(sets, -1, p).copy()
        values[:, :, ~usable] = 0
        for update in updates:
            _fill(values, empty, update, spare[update.column], donors, [seed, block])
        return empty, values

    def products(state: DataFrame, column: int, updates: list[Update]) -> np.ndarray:
        def add_up(batches):
            total = np.zeros((sets, p + 1, p + 1))
            for batch in batches:
                for block, gaps, cells in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                    empty, values = updated(block, gaps, cells, updates)
                    for number, rows in enumerate(values[:, ~empty[:, column]]):
                        own = np.column_stack([np.ones(len(rows)), rows])
                        total[number] += own.T @ own
            yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

        rows = state.select("block", "gaps", "cells").mapInArrow(add_up, "sums binary").collect()
        return sum(np.frombuffer(r["sums"]).reshape(sets, p + 1, p + 1) for r in rows)

    def apply(state: DataFrame, updates: list[Update]) -> DataFrame:
        def write(batches):
            for batch in batches:
                cells = [updated(*row, updates)[1].tobytes() for row in zip(*[batch.column(k).to_pylist() for k in (0, 2, 3)], strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(cells, pa.binary())], names=batch.schema.names)

        return state.mapInArrow(write, schema)

    updates = [Update(c, k) for k, c in enumerate(targets)]
    for sweep in range(sweeps if targets else 0):
        for c in targets:
            sums, step = products(state, c, updates), len(targets) * (sweep + 1) + c
            fits = [fit_column(sums[number], c, np.random.default_rng([seed, step, number])) for number in range(sets)]
            updates = [*updates, Update(c, step, *(np.stack(f) for f in zip(*fits, strict=True)))]
        # The stored blocks are this run's own.
        state, old, path = materialize(apply(state, updates), f"{run}/sweep={sweep}"), path, f"{run}/sweep={sweep}"
        remove_path(spark, old)
        updates = []

    def rows(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                keys = batch.column(1)[at].values
                _, values = updated(*[batch.column(k)[at].as_py() for k in (0, 2, 3)], updates)
                for number, cells in enumerate(values):
                    yield pa.RecordBatch.from_arrays(
                        [keys, pa.array(np.full(len(keys), number + 1)), *[
                            pa.array(cells[:, k]) if usable[k] else pa.nulls(len(keys), pa.float64()) for k in range(p)]],
                        names=[key, "set", *[f"c{k}" for k in range(p)]])

    one = kind.removeprefix("array<").removesuffix(">")
    filled = state.mapInArrow(rows, f"`{key}` {one}, set long, " + ", ".join(f"c{k} double" for k in range(p)))
    return filled.select(key, "set", *[F.col(f"c{k}").cast(df.schema[c].dataType).alias(c) for k, c in enumerate(cols)])


def impute_pmm(df: DataFrame, key: str, cols: list[str], sweeps: int = 20, seed: int = 123, donors: int = 5) -> DataFrame:
    """``df`` with the gaps of ``cols`` filled as in the first set of
    ``impute_sets``; its other columns are unchanged."""
    stored = materialize(df, scratch_path(df.sparkSession, "unimputed"))
    filled = impute_sets(stored, key, cols, 1, sweeps, seed, donors).drop("set")
    return stored.drop(*cols).join(filled, key).select(*df.columns)
