"""Exact largest inner products, by buckets of vectors of similar length.

An inner product is at most the product of both lengths, and its share of that
product is the cosine of the angle. So the score that a query's k-th best
vector has reached sets a local threshold for each bucket: the least cosine
with which a vector of the bucket can still enter.

- Above one: the bucket is skipped.
- High: few directions are left. The query's largest coordinates each allow a
  narrow range of the same coordinate in the bucket's sorted lists, and only
  vectors within these ranges are verified (coordinate pruning).
- Low: the bucket's vectors are verified from the longest to the first that is
  too short (length pruning).

Queries and buckets meet in cells of bounded size, each with its own running
thresholds; the best of all cells are the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuecast.llm.columnar import key_column, key_numbers, whole_vectors
from venuecast.llm.vectors import is_usable
from venuecast.sources.tables import materialize, read_table, scratch_path

SCALE = 64
BEST = 20
QUERY_EVERY = 20
BUCKET_ROWS = 4096
# Bytes of vectors and of queries that meet in one cell.
CELL_BYTES, CELL_QUERY_BYTES = 64 << 20, 4 << 20
# Least local cosine threshold for coordinate pruning, and the number of
# coordinates whose ranges are looked at.
COORDINATE_FROM, FOCUS = 0.8, 3
# Queries multiplied with a bucket at a time.
STRIP = 512
_UNSET = np.iinfo(np.int64).min


def _smallest(matrix: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds them."""
    top = int(np.abs(matrix).max(initial=0))
    return matrix.astype(np.int8 if top < 1 << 7 else np.int16 if top < 1 << 15 else np.int32)


def _matrix(row: dict) -> np.ndarray:
    return np.frombuffer(row["vectors"], np.dtype(f"i{row['item']}")).reshape(row["n"], -1)


def length_buckets(frame: DataFrame, key: str, vector: str, scale: int, queries: Column) -> DataFrame:
    """(bucket, n, longest, item, keys, asked, vectors): vectors of similar
    length side by side, longest first, as one matrix of whole numbers;
    ``asked`` has the places of the queries among them."""

    def pack(batches):
        bucket = TaskContext.get().partitionId() << 24
        for batch in batches:
            for low in range(0, batch.num_rows, BUCKET_ROWS):
                part = batch.slice(low, BUCKET_ROWS)
                whole = whole_vectors(part.column(1), scale)
                size = np.sqrt((whole.astype(np.float64) ** 2).sum(axis=1))
                order = np.argsort(-size, kind="stable")
                small = _smallest(whole[order])
                yield pa.RecordBatch.from_pydict({
                    "bucket": [bucket], "n": [len(order)], "longest": [float(size.max())], "item": [small.itemsize],
                    "keys": [key_numbers(part.column(0))[order].tobytes()],
                    "asked": [np.flatnonzero(part.column(2).to_numpy(zero_copy_only=False)[order]).tobytes()],
                    "vectors": [small.tobytes()]})
                bucket += 1

    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    # Equal lengths are dealt out by the other two columns.
    return (frame.where(is_usable(vector))
            .select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"),
                    F.coalesce(queries, F.lit(False)).alias("asked"), length.alias("length"),
                    F.xxhash64(key).alias("mixed"), F.spark_partition_id().alias("origin"))
            .repartitionByRange(F.desc("length"), "mixed", "origin")
            .sortWithinPartitions(F.desc("length"), "mixed", "origin")
            .select("key", "vector", "asked")
            .mapInArrow(pack, "bucket long, n long, longest double, item long, keys binary, asked binary, vectors binary"))


def _keep_best(found: np.ndarray, k: int) -> np.ndarray:
    """The k best columns of each query; rows: query, score, key, row."""
    found = found[:, np.lexsort((found[3], found[2], -found[1], found[0]))]
    begins = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - begins < k]


def _by_length(queries, vectors, least, size, length, k):
    """Places (query, vector) and scores, from the longest vectors on."""
    with np.errstate(divide="ignore", invalid="ignore"):
        shortest = np.where(least > 0, least / size, 0).min(initial=np.inf)
    reach = int(np.searchsorted(-length, -shortest * (1 - 1e-9), "right"))
    scores = queries @ vectors[:reach].T
    floor = least.astype(np.float64)
    new = np.flatnonzero(least == _UNSET)
    if len(new) and reach > k + 1:
        # One more than k, since a query meets itself.
        floor[new] = np.partition(scores[new], reach - k - 1, axis=1)[:, reach - k - 1]
    query, place = np.nonzero(scores >= floor[:, None])
    return query, place, scores[query, place]


def _by_coordinate(query, vectors, local, size, length, lists):
    """Places and scores of the vectors within the ranges that the largest
    coordinates of one query leave."""
    angle = math.acos(min(1.0, local))
    spans = []
    for f in np.argsort(-np.abs(query), kind="stable")[:FOCUS].tolist():
        own = math.acos(max(-1.0, min(1.0, float(query[f]) / size)))
        low, high = math.cos(min(math.pi, own + angle)) - 1e-9, math.cos(max(0.0, own - angle)) + 1e-9
        low, high = low * length[0 if low < 0 else -1], high * length[0 if high > 0 else -1]
        if f not in lists:
            order = np.argsort(vectors[:, f], kind="stable")
            lists[f] = order, vectors[order, f]
        order, values = lists[f]
        spans.append((np.searchsorted(values, low), np.searchsorted(values, high, "right"), order, f, low, high))
    begin, end, order, focus, _, _ = min(spans, key=lambda s: s[1] - s[0])
    place = order[begin:end]
    for _, _, _, f, low, high in spans:
        if f != focus:
            place = place[(vectors[place, f] >= low) & (vectors[place, f] <= high)]
    return place, vectors[place] @ query


def search_cell(queries: pa.Table, buckets: pa.Table, k: int) -> pa.Table:
    """The k best vectors of these buckets for each of these queries."""
    asked = queries.to_pylist()
    width = max([_matrix(q).shape[1] for q in asked], default=0)
    whole = np.concatenate([np.zeros((0, width), np.int64), *[
        np.pad(m.astype(np.int64), ((0, 0), (0, width - m.shape[1]))) for m in map(_matrix, asked)]])
    own = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(q["rows"], np.int64) for q in asked]])
    keys = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(q["keys"], np.int64) for q in asked]])
    size = np.sqrt((whole.astype(np.float64) ** 2).sum(axis=1))
    least = np.full(len(whole), _UNSET)
    best = np.zeros((4, 0), np.int64)
    for bucket in sorted(buckets.to_pylist() if len(whole) else [], key=lambda b: -b["longest"]):
        vectors = _matrix(bucket)
        shared = min(width, vectors.shape[1])
        limit = shared * int(np.abs(whole).max(initial=0)) * int(np.abs(vectors.astype(np.int64)).max(initial=0))
        exact = np.float32 if limit < 1 << 24 else np.float64 if limit < 1 << 53 else np.int64
        length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        vectors, asking = vectors[:, :shared].astype(exact), whole[:, :shared].astype(exact)
        with np.errstate(divide="ignore", invalid="ignore"):
            local = np.where(least > 0, least / (size * length[0]), 0)
        coordinate = (local >= COORDINATE_FROM) & (local <= 1 + 1e-9)
        found, lists = [best], {}
        for q in np.flatnonzero(coordinate).tolist():
            place, scores = _by_coordinate(asking[q], vectors, float(local[q]), size[q], length, lists)
            ok = scores >= least[q]
            found.append(_found(np.full(ok.sum(), q), place[ok], scores[ok], bucket, own))
        other = np.flatnonzero(local < COORDINATE_FROM)
        for strip in (other[i:i + STRIP] for i in range(0, len(other), STRIP)):
            q, place, scores = _by_length(asking[strip], vectors, least[strip], size[strip], length, k)
            found.append(_found(strip[q], place, scores, bucket, own))
        best = _keep_best(np.concatenate(found, axis=1), k)
        full = np.flatnonzero(np.bincount(best[0], minlength=len(whole)) == k)
        least[full] = best[1, np.searchsorted(best[0], full, "right") - 1]
    return pa.table({"query_row": own[best[0]], "query": key_column(keys[best[0]]), "key": key_column(best[2]),
                     "row": best[3], "score": best[1]})


def _found(query, place, scores, bucket, own):
    row = bucket["bucket"] * BUCKET_ROWS + place
    out = np.stack([query, scores.astype(np.int64), np.frombuffer(bucket["keys"], np.int64)[place], row])
    return out[:, row != own[query]]


def _query_blocks(batches):
    """The queries of each bucket, with the row that each has among all."""
    for batch in batches:
        for b in batch.to_pylist():
            at = np.frombuffer(b["asked"], np.int64)
            if len(at):
                yield pa.RecordBatch.from_pydict({
                    "bucket": [b["bucket"]], "n": [len(at)], "item": [b["item"]],
                    "keys": [np.frombuffer(b["keys"], np.int64)[at].tobytes()],
                    "rows": [(b["bucket"] * BUCKET_ROWS + at).tobytes()], "vectors": [_matrix(b)[at].tobytes()]})


def largest_products(frame: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding",
                     k: int = BEST, scale: int = SCALE) -> DataFrame:
    """(query, rank, key, score): for each row that ``queries`` marks, the k
    other rows with the largest inner product, equal ones by ascending key.

    Components count as ``floor(scale * component)``, held within 2**26, and
    missing ones of a shorter vector as zero. Rows whose vector is null or has a
    null or non-finite component take no part. Repeated rows and keys stand each
    for themselves: the copy of a query is one of its candidates. A null key is
    returned as null, before all others. Other columns are not read. An empty
    table gives an empty result.
    """
    spark = frame.sparkSession
    # Stored, since rows are told apart by their place in a bucket.
    buckets = materialize(length_buckets(frame, key, vector, scale, queries), scratch_path(spark, "length-buckets"))
    total, asked = (x or 0 for x in buckets.agg(
        F.sum(F.octet_length("vectors")), F.sum(F.octet_length("vectors") * F.octet_length("asked") / 8 / F.col("n"))).first())
    columns = 1 + int(total) // CELL_BYTES
    wanted = -(-2 * spark.sparkContext.defaultParallelism // columns)
    lines = max(1 + int(asked) // CELL_QUERY_BYTES, wanted)
    group = lambda n: F.pmod(F.xxhash64("bucket"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    blocks = buckets.mapInArrow(_query_blocks, "bucket long, n long, item long, keys binary, rows binary, vectors binary")
    cells = (blocks.select("*", group(lines).alias("line"), every(columns).alias("column")).groupBy("line", "column")
             .cogroup(buckets.drop("asked").select("*", group(columns).alias("column"), every(lines).alias("line"))
                      .groupBy("line", "column"))
             .applyInArrow(lambda q, b: search_cell(q, b, k),
                           "query_row long, query long, key long, row long, score long"))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_first("key"), "row")
    return (cells.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query", "rank", "key", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best other embeddings of every twentieth one."""
    found = largest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")
