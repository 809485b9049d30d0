"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuecast.sources.tables import materialize, scratch_path


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hangs its larger neighbours under its smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node hangs itself and its smaller neighbours under the smallest."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest
    reachable node.

    ``edges`` has two columns of comparable ids. Self-links, repeated links and
    rows with a null end are ignored. Each step writes its edges to the shared
    folder, so plans stay short and a lost executor costs one step. A node's
    neighbours are only aggregated and joined, never gathered in one place.
    """
    a, b = edges.columns
    spark = edges.sparkSession
    now = materialize(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(),
                      scratch_path(spark, "links"))
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = mark
        now = materialize(_small_star(_large_star(now)), scratch_path(spark, "links"))
