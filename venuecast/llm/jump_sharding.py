"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a
table of ring positions; adding a shard moves only the rows that go to it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from venuecast.sources.tables import read_table, scratch_path

SHARDS = 24
# Rows of a shard are numbered in blocks of about this many rows, by different
# tasks. The table of block offsets has at most shards x MAX_BLOCKS rows.
BLOCK_ROWS = 1000
MAX_BLOCKS = 10_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: every jump of the key's own random sequence
    leads to the next shard count at which the key would move."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    target = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = target[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        target[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key, shards: int):
    """Column: shard of a key column (any type; null keys share one shard)."""

    @F.pandas_udf(IntegerType())
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards))

    return place(F.xxhash64(key))


def write_shards(frame: DataFrame, path: str, key: str, shards: int) -> DataFrame:
    """Write all rows into ``path``/shard=N/ and return them as read back, with
    ``shard`` and ``slot`` (the row's place in its shard, gapless from 0).

    Rows are numbered by key; rows with equal keys stay together, in the order
    of a hash of their other columns. Columns named shard or slot are replaced.
    An empty table gives an empty result.
    """
    columns = [c for c in frame.columns if c not in ("shard", "slot")]
    blocks = int(min(MAX_BLOCKS, 1 + frame.count() // (shards * BLOCK_ROWS)))
    block = F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks)).cast("int")
    placed = frame.select(*columns, shard_of(F.col(key), shards).alias("shard"), block.alias("__block"))
    counts = (frame.select(shard_of(F.col(key), shards).alias("shard"), block.alias("__block"))
              .groupBy("shard", "__block").count())
    before = Window.partitionBy("shard").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "__block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("shard", "__block").orderBy(key, F.xxhash64(*columns))
    numbered = (placed.withColumn("__row", F.row_number().over(within))
                .join(F.broadcast(starts), ["shard", "__block"])
                .select(*columns, "shard", (F.col("__start") + F.col("__row") - 1).alias("slot")))
    numbered.write.partitionBy("shard").parquet(path)
    schema = numbered.select(*columns, "slot", "shard").schema
    return frame.sparkSession.read.schema(schema).parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into shards and describe each row as stored."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    stored = write_shards(docs, scratch_path(spark, "shards"), "doc_id", SHARDS)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return stored.select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
