"""Exact selection by rank: order statistics, percentiles, and samples of an
exact size, without sorting a column or holding it in one task.

The value at a rank is found by counting. A range that holds it is cut into equal
cells; one aggregation gives each cell's count, smallest and largest value; the
cell with the rank is the next range. A column with few different values needs
one such pass, a continuous one two or three."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuecast.operators.sample import uniform_draw
from venuecast.sources.tables import materialize, remove_path, scratch_path

# Cells of a range, of which each gives one row to the driver.
CELLS = 4096


def _same_group(ranges: DataFrame, by: list[str]) -> Column:
    condition = F.col("_x").between(F.col("_low"), F.col("_high"))
    for k, c in enumerate(by):
        condition &= F.col(c).eqNullSafe(ranges[f"_g{k}"])
    return condition


def values_at_ranks(df: DataFrame, by: list[str], value: str | Column,
                    ranks: Callable[[int], list[int]]) -> dict[tuple, list[tuple[float, int, int]]]:
    """Per group, for each rank (from 0) that ``ranks`` names for its number of
    values: the value there, how many are smaller, and how many equal.

    For columns of finite numbers; nulls and NaN don't count. The groups and
    their ranks are held by the driver, so there should be few."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "ranked-values")
    x = (F.col(value) if isinstance(value, str) else value).cast("double").alias("_x")
    rows = materialize(df.select(*by, x).where("_x is not null and not isnan(_x)"), path)
    groups = rows.groupBy(*by).agg(F.count("*").alias("_n"), F.min("_x").alias("_low"), F.max("_x").alias("_high")).collect()
    found = {tuple(g[c] for c in by): [[k, g["_low"], g["_high"], 0, g["_n"]] for k in ranks(g["_n"])] for g in groups if g["_n"]}
    kinds = ", ".join(f"_g{k} {df.schema[c].dataType.simpleString()}" for k, c in enumerate(by))
    schema = "_id int, _low double, _high double" + (", " + kinds if by else "")
    while ranges := sorted({(low, high, group) for group, asked in found.items() for _, low, high, _, _ in asked if low < high}, key=str):
        wanted = spark.createDataFrame([(k, low, high, *group) for k, (low, high, group) in enumerate(ranges)], schema)
        cell = F.least(F.floor((F.col("_x") - F.col("_low")) / (F.col("_high") - F.col("_low")) * CELLS), F.lit(CELLS - 1))
        cells: dict[int, list] = {}
        # One row per range.
        for r in (rows.join(F.broadcast(wanted), _same_group(wanted, by)).groupBy("_id", cell.alias("_cell"))
                  .agg(F.count("*").alias("n"), F.min("_x").alias("low"), F.max("_x").alias("high")).orderBy("_id", "_cell").collect()):
            cells.setdefault(r["_id"], []).append((r["n"], r["low"], r["high"]))
        at = {r: k for k, r in enumerate(ranges)}
        for group, asked in found.items():
            for one in asked:
                rank, low, high, below, _ = one
                for n, least, most in cells[at[low, high, group]] if low < high else []:
                    if below + n > rank:
                        one[1:] = least, most, below, n
                        break
                    below += n
    remove_path(spark, path)
    return {group: [(low, below, n) for _, low, _, below, n in asked] for group, asked in found.items()}


def percentiles(df: DataFrame, by: list[str], value: str | Column, probs: list[float], names: list[str]) -> DataFrame:
    """Exact percentiles of each group, interpolated between the two values
    around position ``p * (n - 1)``. Groups without values have no row."""
    places = lambda n: [min(int(p * (n - 1)) + up, n - 1) for p in probs for up in (0, 1)]
    rows = []
    for group, found in values_at_ranks(df, by, value, lambda n: [*places(n), n - 1]).items():
        *found, (_, below, equal) = found
        n = below + equal
        values = []
        for k, p in enumerate(probs):
            share = p * (n - 1) - int(p * (n - 1))
            values.append((1 - share) * found[2 * k][0] + share * found[2 * k + 1][0])
        rows.append((*group, *values))
    kinds = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in by] + [f"`{c}` double" for c in names]
    return df.sparkSession.createDataFrame(rows, ", ".join(kinds))


def mark_sample(df: DataFrame, keys: list[str], size: Callable[[int], int], seed: int, name: str) -> DataFrame:
    """``df`` with a column ``name`` that is true for exactly ``size(n)`` of its n
    rows (all, if there are fewer), each with the same chance.

    The rows follow from the seed and their keys, whatever their order; rows with
    equal keys are interchangeable."""
    draw = uniform_draw(keys, seed)
    found = values_at_ranks(df, [], draw, lambda n: [min(size(n), n) - 1, n - 1] if size(n) > 0 else []).get(())
    if not found:
        return df.withColumn(name, F.lit(False))
    (limit, below, equal), (_, others, last) = found
    left = min(size(others + last), others + last) - below
    marked = df.withColumn(name, draw <= limit)
    if left == equal:
        return marked
    # Only rows whose draws are equal, hardly ever more than two.
    tied = df.where(draw == limit).withColumn(name, F.row_number().over(Window.orderBy(*keys)) <= left)
    return marked.where(draw != limit).unionByName(tied)


def sample_rows(df: DataFrame, keys: list[str], n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows at random, or all if there are fewer."""
    return mark_sample(df, keys, lambda _: n, seed, "_taken").where("_taken").drop("_taken")


def random_split(df: DataFrame, keys: list[str], share: float, seed: int) -> DataFrame:
    """``df`` with ``split``: 'train' for exactly floor(share * n) rows, drawn
    without regard to any column, 'test' for the others."""
    part = Fraction(str(share))
    marked = mark_sample(df, keys, lambda n: n * part.numerator // part.denominator, seed, "_train")
    return marked.withColumn("split", F.when(F.col("_train"), "train").otherwise("test")).drop("_train")


def sample_groups(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """All rows of exactly ``n`` keys drawn at random, or of all if there are
    fewer. Each key has the same chance, however many rows it has."""
    drawn = sample_rows(df.select(key).where(F.col(key).isNotNull()).distinct(), [key], n, seed)
    return df.join(drawn, key, "left_semi")
