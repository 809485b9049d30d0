"""Token-id files with keyed access.

A file set is a table whose rows are segments of a few megabytes: raw token ids
in key order, the place of each document, and a minimal perfect hash of the
keys. A lookup hashes the key to its slot, compares the fingerprint stored
there, and reads the document's ids at the stored place: constant time, without
a search and without decoding other documents.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuecast.llm.chunk_tokens import read_vocabulary, shared_encoder
from venuecast.llm.columnar import mix, ranges
from venuecast.sources.tables import read_table, scratch_path

# Token ids after which a segment ends (a longer document has its own).
SEGMENT_TOKENS = 1 << 20
_KEYS_PER_BUCKET = 2

SEGMENT = ("first_key long, last_key long, n_tokens long, width int, payload binary, keys array<long>, "
           "places array<int>, seeds array<int>, slots array<int>, prints array<int>")


def _slot(keys: np.ndarray, seed, n: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + np.asarray(seed, np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)


def _print(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ np.uint64(0x5DEECE66D)) >> np.uint64(33)).astype(np.int32)


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """Seeds, one per bucket of about two keys, that send distinct keys to
    distinct slots 0 .. n-1. Large buckets look for a seed that hits only free
    slots; a bucket of one key stores its slot itself, as a negative number."""
    n = len(keys)
    buckets = -(-n // _KEYS_PER_BUCKET)
    seeds = np.zeros(buckets, np.int32)
    bucket = _slot(keys, 0, buckets)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=buckets)
    ends = np.cumsum(sizes)
    taken = np.zeros(n, bool)
    for b in np.argsort(-sizes, kind="stable"):
        own = keys[order[ends[b] - sizes[b]:ends[b]]]
        if len(own) < 2:
            break
        seed = 0
        while True:
            tries = np.arange(seed + 1, seed + 17)
            slots = _slot(np.tile(own, 16), np.repeat(tries, len(own)), n).reshape(16, -1)
            ordered = np.sort(slots, axis=1)
            good = ~taken[slots].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            if good.any():
                seeds[b] = tries[good.argmax()]
                taken[slots[good.argmax()]] = True
                break
            seed += 16
    single = np.flatnonzero(sizes == 1)
    seeds[single] = -np.flatnonzero(~taken)[:len(single)] - 1
    return seeds


def hashed_slots(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """Slot of each key under a perfect hash of ``n`` keys."""
    seed = seeds[_slot(keys, 0, len(seeds))]
    return np.where(seed < 0, -seed - 1, _slot(keys, np.maximum(seed, 0), n))


def _segment(keys: np.ndarray, ids: np.ndarray, counts: np.ndarray, width: int) -> pa.RecordBatch:
    if int(ids.max(initial=0)) >> 8 * width:
        raise ValueError(f"id {ids.max()} needs more than {width} bytes")
    known, entry = np.unique(keys, return_index=True)
    seeds = perfect_hash(known)
    slot = hashed_slots(known, seeds, len(known))
    slots, prints = np.zeros(len(known), np.int32), np.zeros(len(known), np.int32)
    slots[slot], prints[slot] = entry, _print(known)
    values = [int(keys[0]), int(keys[-1]), int(counts.sum()), width, ids.astype(f"<u{width}").tobytes(), keys,
              np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), seeds, slots, prints]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 4]
    names = [field.split()[0] for field in SEGMENT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)


def write_token_files(frame: DataFrame, path: str, vocabulary: str, end_id: int, key: str = "doc_id",
                      text: str = "text", width: int = 2) -> DataFrame:
    """Encode every text, end it with ``end_id``, and write the ids under
    ``path`` in ascending key order; returns the stored segments.

    ``width`` is the number of bytes of an id, 2 or 4; an id that needs more
    fails the job.
    A null text has the end id alone. Rows with equal keys are stored next to
    each other, ordered by text. Rows without a key are left out."""

    def encode(batches):
        encoder = shared_encoder(vocabulary)
        held, waiting = [], 0

        def close():
            keys, ids, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            return _segment(keys, ids, counts, width)

        for batch in batches:
            keys = batch.column(0).to_numpy()
            for low, high, ids, first in encoder.encode(batch.column(1)):
                # Equal keys stay in one segment.
                if waiting >= SEGMENT_TOKENS and held[-1][0][-1] != keys[low]:
                    yield close()
                    held, waiting = [], 0
                held.append((keys[low:high], np.insert(ids, first[1:], end_id), np.diff(first) + 1))
                waiting += len(ids)
        if held:
            yield close()

    (frame.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
     .repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(encode, SEGMENT).write.parquet(path))
    return frame.sparkSession.read.schema(SEGMENT).parquet(path)


def _found(segment: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each stored document with one of ``keys`` (distinct), and its key."""
    slots, stored = segment["slots"], segment["keys"]
    slot = hashed_slots(keys, segment["seeds"], len(slots))
    known = segment["prints"][slot] == _print(keys)
    keys, entry = keys[known], slots[slot[known]].astype(np.int64)
    copies = np.searchsorted(stored, keys, "right") - entry if len(slots) < len(stored) else np.ones(len(keys), np.int64)
    return ranges(entry, copies), np.repeat(keys, copies)


def read_documents(segments: DataFrame, keys: list[int] | None = None) -> DataFrame:
    """(key, segment, place, ids) of the documents with these keys, or of all;
    ``ids`` are little-endian unsigned 32-bit integers, ``place`` counts the ids
    before the document in its segment, ``segment`` is the segment's first key.

    A key that is not stored is found with a chance of one in two billion per
    segment whose key range holds it."""
    names = [field.split()[0] for field in SEGMENT.split(", ")]
    asked = None if keys is None else np.unique(np.array(keys, np.int64))
    if asked is not None:
        segments = segments.where(F.exists(F.array(*[F.lit(int(k)) for k in asked]).cast("array<long>"),
                                           lambda k: k.between(F.col("first_key"), F.col("last_key"))))

    def read(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                cells = {n: batch.column(k)[row] for k, n in enumerate(names)}
                segment = {n: cells[n].values.to_numpy() for n in ("keys", "places", "seeds", "slots", "prints")}
                wanted = np.unique(segment["keys"]) if asked is None else asked[
                    (asked >= segment["keys"][0]) & (asked <= segment["keys"][-1])]
                at, found = _found(segment, wanted)
                ids = np.frombuffer(cells["payload"].as_buffer(), f"<u{cells['width'].as_py()}").astype("<u4").tobytes()
                places = segment["places"].astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(found), pa.array(np.full(len(at), segment["keys"][0])), pa.array(places[at]),
                    pa.array([ids[4 * places[i]:4 * places[i + 1]] for i in at], pa.binary())],
                    names=["key", "segment", "place", "ids"])

    return segments.select(*names).mapInArrow(read, "key long, segment long, place long, ids binary")


def token_file_contents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and describe each as read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    segments = write_token_files(read_table(spark, data_dir, "documents"), scratch_path(spark, "token-files"),
                                 read_vocabulary(os.path.join(folder, "word_bpe_49k.json")), end_id=2)
    # One narrow row per segment of a million ids.
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select(F.col("first_key").alias("segment"), "n_tokens").select(
        "segment", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    return read_documents(segments).select(
        "key", "segment", "place", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    ).join(starts, "segment").select(F.col("key").alias("doc_id"), (F.col("before") + F.col("place")).alias("start"),
                                     "n_tokens", "ids_crc32")
