"""Local quadratic trends of a target along many predictors at once.

Rows are first added up per predictor and value. A trend point's bandwidth, the
distance within which a set share of all rows lies, is found by counting rows in
ever smaller ranges of distances. Its weighted least squares come from QR factors
that each task makes of its own values; factors of several tasks are stacked and
factored again, so no task sees all values and no precision is lost in squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuecast.sources.tables import materialize, remove_path, scratch_path

# Ranges of distances counted in one pass, per trend point.
CELLS = 256
# Nearest distinct values kept per point: three must lie within the bandwidth, and
# at most two values are equally far, so the next distance is among five.
NEAREST = 5


def value_counts(df: DataFrame, y: str, cols: list[str]) -> DataFrame:
    """(variable, x, n, total): rows and sum of ``y`` for each value of each column;
    null, NaN and infinite values are left out."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("x")) for c in cols]))
    long = df.where(F.col(y).isNotNull()).select(F.col(y).cast("double").alias("y"), pairs.alias("v")).select("y", "v.*")
    return (long.where(F.abs("x") < float("inf")).groupBy("variable", "x")
            .agg(F.count("*").alias("n"), F.sum("y").alias("total")))


def _distances_at_rank(values: DataFrame, points: pd.DataFrame) -> np.ndarray:
    """For each point (variable, x0, far, rank) the distance of the ``rank``-th
    nearest row, from 1; ``far`` is the largest distance."""
    spark = values.sparkSession
    asked = pd.DataFrame({"id": np.arange(len(points)), "variable": points["variable"], "x0": points["x0"],
                          "low": 0.0, "high": points["far"], "left": points["rank"]})
    out = np.zeros(len(points))
    while len(asked):
        # One row per trend point, so its size doesn't depend on the table.
        ranges = F.broadcast(spark.createDataFrame(asked, "id long, variable string, x0 double, low double, high double, left long"))
        away = values.join(ranges, "variable").withColumn("d", F.abs(F.col("x") - F.col("x0"))).where("d between low and high")
        cell = F.least(F.floor((F.col("d") - F.col("low")) / (F.col("high") - F.col("low")) * CELLS), F.lit(CELLS - 1))
        cells = away.groupBy("id", "left", cell.alias("cell")).agg(
            F.sum("n").alias("n"), F.min("d").alias("low"), F.max("d").alias("high"))
        upto = cells.withColumn("upto", F.expr("sum(n) over (partition by id order by cell)"))
        found = (upto.where("upto >= left and upto - n < left")
                 .select("id", "low", "high", (F.col("left") - F.col("upto") + F.col("n")).alias("left")).toPandas())
        done = found["low"] == found["high"]
        out[found.loc[done, "id"]] = found.loc[done, "low"]
        asked = asked[["id", "variable", "x0"]].merge(found[~done], on="id")
    return out


def _nearest(values: DataFrame, points: pd.DataFrame) -> list[list[float]]:
    """Distances from each point to its nearest distinct values, in order."""
    places = {v: (p.index.to_numpy(), p["x0"].to_numpy()) for v, p in points.groupby("variable")}

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for variable, some in batch.groupby("variable"):
                if variable in places:
                    ids, x0 = places[variable]
                    d = np.sort(np.abs(some["x"].to_numpy() - x0[:, None]), axis=1)[:, :NEAREST]
                    yield pd.DataFrame({"id": np.repeat(ids, d.shape[1]), "d": d.ravel()})

    ranked = values.select("variable", "x").mapInPandas(near, "id long, d double").withColumn(
        "place", F.expr("row_number() over (partition by id order by d)"))
    found = ranked.where(F.col("place") <= NEAREST).groupBy("id").agg(F.sort_array(F.collect_list("d")).alias("d")).collect()
    return [d for _, d in sorted((r["id"], r["d"]) for r in found)]


def _local_fits(values: DataFrame, points: pd.DataFrame) -> dict[int, float]:
    """Value at each point (variable, x0, h) of the quadratic that fits best under
    tricube weights of bandwidth ``h``."""
    places = {v: (p.index.to_numpy(), p["x0"].to_numpy(), p["h"].to_numpy()) for v, p in points.groupby("variable")}

    def factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for variable, some in batch.groupby("variable"):
                if variable not in places:
                    continue
                _, x0, h = places[variable]
                n = some["n"].to_numpy(float)
                u = (some["x"].to_numpy() - x0[:, None]) / h[:, None]
                weight = np.sqrt(n * np.clip(1 - np.abs(u)**3, 0, None)**3)
                mean = np.broadcast_to(some["total"].to_numpy() / n, u.shape)
                rows = np.stack([np.ones_like(u), u, u * u, mean], axis=2) * weight[:, :, None]
                held[variable] = factor(np.concatenate([held.get(variable, np.zeros((len(x0), 0, 4))), rows], axis=1))
        for variable, r in held.items():
            yield pd.DataFrame({"variable": variable, "id": places[variable][0], "r": list(r.reshape(len(r), 16))})

    def factor(rows: np.ndarray) -> np.ndarray:
        """Triangular factor of each matrix, with as many rows as columns."""
        padded = np.concatenate([rows, np.zeros((len(rows), 4, 4))], axis=1)
        return np.linalg.qr(padded, mode="r")

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("id", kind="stable")
        ids = parts["id"].unique()
        r = factor(np.stack(parts["r"].to_list()).reshape(len(ids), -1, 4))
        return pd.DataFrame({"id": ids, "value": [np.linalg.lstsq(m[:3, :3], m[:3, 3], rcond=1e-14)[0][0] for m in r]})

    parts = values.mapInPandas(factors, "variable string, id long, r array<double>")
    return {r["id"]: r["value"] for r in parts.groupBy("variable").applyInPandas(solve, "id long, value double").collect()}


def local_trends(df: DataFrame, y: str, cols: list[str], points: int = 80, share: float = 0.75) -> pd.DataFrame:
    """(variable, point, x, trend) at ``points`` equal steps from each column's
    smallest to its largest value.

    A point's bandwidth is the distance of its ``floor(share * n)``-th nearest row,
    or the next larger one with three distinct values nearer; without any, the trend
    is NaN. Columns with fewer than three distinct values have no rows."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "value-counts")
    values = materialize(value_counts(df, y, cols), path)
    spans = values.groupBy("variable").agg(F.count("*").alias("kinds"), F.sum("n").alias("n"), F.min("x").alias("low"),
                                           F.max("x").alias("high")).where("kinds >= 3").orderBy("variable").collect()
    if not spans:
        remove_path(spark, path)
        return pd.DataFrame({"variable": [], "point": [], "x": [], "trend": []})
    part = Fraction(str(share))
    at = pd.concat([pd.DataFrame({
        "variable": s["variable"], "point": np.arange(1, points + 1), "x0": np.linspace(s["low"], s["high"], points),
        "rank": max(1, s["n"] * part.numerator // part.denominator), "low": s["low"], "high": s["high"]}) for s in spans], ignore_index=True)
    at["far"] = np.maximum(at["x0"] - at["low"], at["high"] - at["x0"])
    ranked = _distances_at_rank(values, at)
    at["h"] = [h if h > near[2] else min((d for d in near if d > near[2]), default=np.nan)
               for h, near in zip(ranked, _nearest(values, at), strict=True)]
    fits = _local_fits(values, at[at["h"].notna()])
    remove_path(spark, path)
    return pd.DataFrame({"variable": at["variable"], "point": at["point"], "x": at["x0"],
                         "trend": [fits.get(k, np.nan) for k in at.index]})
