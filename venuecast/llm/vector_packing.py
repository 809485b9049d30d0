"""Packing tokenised examples into training sequences as vector bin packing.

A sequence has three limits at once: tokens, segments and loss-bearing tokens.
The open sequence takes the example whose demands have the largest dot product
with what is left of the limits, among those that fit; when none fits, one is
cut to fill the rest.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.llm.chunk_tokens import PieceEncoder, read_vocabulary
from venuecast.llm.columnar import ranges
from venuecast.sources.tables import read_table

# Examples that compete for a sequence at a time.
POOL = 1024
# A rest of fewer tokens than this is padded, not filled with a cut example.
LEAST_CUT = 16
# Distinct pieces of text that a task remembers encoded.
REMEMBERED = 1 << 19


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


def pack(lengths: np.ndarray, loss_free: np.ndarray, limits: Limits) -> np.ndarray:
    """Rows (example, start, length, sequence, offset) for a pool of examples.

    ``loss_free`` is the number of leading tokens of each example that bear no
    loss. Every token is in exactly one row; offsets are gapless in a sequence."""
    left, free = lengths.astype(np.int64), loss_free.astype(np.int64)
    # Whole sequences of a long example need no choice.
    whole = left // limits.tokens if limits.loss_tokens >= limits.tokens else np.zeros_like(left)
    example = np.repeat(np.arange(len(left)), whole)
    start = ranges(np.zeros_like(whole), whole) * limits.tokens
    full = np.stack([example, start, np.full_like(start, limits.tokens), np.arange(len(start)), np.zeros_like(start)], axis=1)
    start = whole * limits.tokens
    left = left - start
    free = np.maximum(free - start, 0)
    loss = np.maximum(left - free, 0)
    tokens_left = segments_left = loss_left = 0
    sequence, rows, waiting = len(full) - 1, [], int((left > 0).sum())
    while waiting:
        x = -1
        if segments_left:
            # The segment's share of the dot product is the same for all.
            gain = left * (tokens_left / limits.tokens**2) + loss * (loss_left / limits.loss_tokens**2)
            gain[(left > tokens_left) | (loss > loss_left) | (left == 0)] = -1
            x = int(gain.argmax())
            size = int(left[x])
            if gain[x] < 0:
                x = -1
                if tokens_left >= LEAST_CUT and loss_left:
                    x = int(left.argmax())
                    size = int(min(left[x], tokens_left, loss_left + free[x]))
        if x < 0:
            sequence += 1
            tokens_left, segments_left, loss_left = limits.tokens, limits.segments, limits.loss_tokens
            continue
        rows.append((x, start[x], size, sequence, limits.tokens - tokens_left))
        tokens_left, segments_left = tokens_left - size, segments_left - 1
        loss_left -= max(0, size - int(free[x]))
        start[x] += size
        left[x] -= size
        free[x] = max(0, free[x] - size)
        loss[x] = max(0, left[x] - free[x])
        waiting -= left[x] == 0
    return np.concatenate([full, np.array(rows, np.int64).reshape(-1, 5)])


def pack_texts(frame: DataFrame, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text",
               prompt: str | None = None, limits: Limits = Limits()) -> DataFrame:
    """One row per piece: (key, start, length, ids, doc_tokens, sequence_id,
    offset); ``ids`` are little-endian unsigned 32-bit integers.

    Each text is encoded whole and ended with ``end_id``; a null text has the
    end id alone. ``prompt`` names a column with the leading part of the text
    that bears no loss (its own token count is taken). Each task packs the rows
    it reads in pools, so nothing is shuffled; sequence ids are unique but not
    consecutive. Repeated rows are packed each for itself.
    """
    columns = [F.col(key).cast("long"), F.col(text), *([F.col(prompt)] if prompt else [])]

    def place(batches):
        encoder = PieceEncoder(vocabulary, REMEMBERED)
        base, pool, waiting = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            free = [np.diff(f) for *_, f in encoder.encode(batch.column(2))] if prompt else []
            free = np.concatenate(free) if free else np.zeros(batch.num_rows, np.int64)
            for low, high, ids, first in encoder.encode(batch.column(1)):
                ended = np.insert(ids, first[1:], end_id)
                pool.append((batch.column(0).slice(low, high - low), ended, first + np.arange(len(first)), free[low:high]))
                waiting += high - low
                if waiting >= POOL:
                    out, base = _packed(pool, base, limits)
                    yield out
                    pool, waiting = [], 0
        if waiting:
            yield _packed(pool, base, limits)[0]

    return frame.select(*columns).mapInArrow(
        place, f"`{key}` long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _packed(pool, base, limits):
    keys = pa.concat_arrays([p[0] for p in pool])
    ids = np.concatenate([p[1] for p in pool]).astype("<u4")
    n = np.concatenate([np.diff(p[2]) for p in pool])
    first = np.cumsum(n) - n
    rows = pack(n, np.concatenate([p[3] for p in pool]), limits)
    at = first[rows[:, 0]] + rows[:, 1]
    raw = ids.tobytes()
    pieces = pa.array([raw[4 * a:4 * (a + k)] for a, k in zip(at, rows[:, 2], strict=True)], pa.binary())
    out = pa.RecordBatch.from_arrays(
        [keys.take(pa.array(rows[:, 0])), pa.array(rows[:, 1]), pa.array(rows[:, 2]), pieces,
         pa.array(n[rows[:, 0]]), pa.array(rows[:, 3] + base), pa.array(rows[:, 4])],
        names=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return out, base + int(rows[:, 3].max()) + 1


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 1024 tokens, each piece with the
    checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_texts(read_table(spark, data_dir, "documents"),
                        read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
