"""Language-model scores from a weighted backoff automaton.

Every word sequence of the training texts is a state. A state has arcs for the
words that follow it in these texts and a failure arc, with a weight, to the
state of the same sequence without its first word; the root knows every word by
its corpus count. After each word of a text, the state is the longest known
sequence that ends there.

No sequence is left out, however rare, so the automaton grows with the corpus
and never stands in one place. It is a stored table of sequence counts, dealt
out by ranges of sequence hashes; each block of texts gets the counts of its own
sequences, from which the weights of their arcs follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.llm.columnar import SPACED, chunks, mix, text_bytes, word_chunks
from venuecast.sources.tables import materialize, read_table, scratch_path

ORDER = 3
# Share of its probability that a state seen once gives to its failure arc. It
# falls with the fourth root of the state's count, since the number of different
# words after a sequence grows more slowly than its count.
DISCOUNT = 0.5
# Texts are handled in blocks of about this many bytes.
BLOCK_BYTES = 16 << 20
# Stands for the end of a text, a token like any word.
END = np.uint64(0xE0D)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each closed by the end token, and the index of
    each text's first token."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, some, first in word_chunks(column, SPACED):
        hashes.append(np.insert(some, first[1:], END))
        counts.append(np.diff(first) + 1)
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def sequences(tokens: np.ndarray, first: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every sequence of ``order`` tokens within a text, and its start."""
    at = np.arange(max(0, len(tokens) - order + 1))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = at[owner[at] == owner[at + order - 1]]
    code = np.full(len(at), order, np.uint64)
    for k in range(order):
        code = mix(code * _STEP + tokens[at + k])
    return code, at


def squeeze(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with equal bytes of all numbers side by side."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(data: bytes, n: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).ravel()


def blocks(frame: DataFrame, key: str, text: str, training) -> DataFrame:
    """(block, size, data): neighbouring rows of a task as one compressed Arrow
    table of key, text and training, and the bytes of their texts."""

    def pack(batches):
        block, size, held = TaskContext.get().partitionId() << 32, 0, []

        def packed():
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for rows in held:
                    out.write_batch(rows)
            return pa.RecordBatch.from_pydict({"block": [block], "size": [size], "data": [sink.getvalue().to_pybytes()]})

        for batch in batches:
            offsets = text_bytes(batch.column("text"))[1]
            for low, high in chunks(offsets):
                held.append(batch.slice(low, high - low))
                size += int(offsets[high] - offsets[low])
                if size >= BLOCK_BYTES:
                    yield packed()
                    block, size, held = block + 1, 0, []
        if held:
            yield packed()

    return frame.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training")).mapInArrow(pack, "block long, size long, data binary")


def _rows(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all().combine_chunks()


def count_sequences(placed: DataFrame, order: int) -> DataFrame:
    """(block, length, range, n, counts, tokens, types): for the distinct
    sequences of a block, in order of their hashes, how often each stands in all
    training texts. ``tokens`` and ``types`` add up to the number of training
    tokens and of different ones.

    Equal sequences of all blocks meet in one range of hashes, where each block
    has at most one of them; so frequent sequences burden no range."""
    ranges = 64 + (placed.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES
    borders = np.array([k * (2**64 // ranges) for k in range(1, ranges)], np.uint64)

    def send(batches):
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
                rows = _rows(data.as_buffer())
                tokens, first = text_tokens(rows["text"].combine_chunks())
                use = np.repeat(rows["training"].to_numpy(), np.diff(first))
                for length in range(1, order + 1):
                    code, at = sequences(tokens, first, length)
                    known, which = np.unique(code, return_inverse=True)
                    uses = np.bincount(which[use[at]], minlength=len(known))
                    cuts = [0, *np.searchsorted(known, borders), len(known)]
                    some = [(k, low, high) for k, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)) if high > low]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block] * len(some), pa.int64()), pa.array([length] * len(some), pa.int32()),
                         pa.array([k for k, _, _ in some], pa.int32()), pa.array([int(high - low) for _, low, high in some], pa.int64()),
                         pa.array([squeeze(np.diff(known[low:high], prepend=np.uint64(0))) for _, low, high in some], pa.binary()),
                         pa.array([squeeze(uses[low:high]) for _, low, high in some], pa.binary())],
                        names=["block", "length", "range", "n", "codes", "uses"])

    def add_up(sent: pa.Table) -> pa.Table:
        n = sent["n"].to_pylist()
        codes = np.concatenate([np.cumsum(unsqueeze(c.as_py(), k, np.uint64), dtype=np.uint64) for c, k in zip(sent["codes"], n, strict=True)])
        uses = np.concatenate([unsqueeze(u.as_py(), k, np.int64) for u, k in zip(sent["uses"], n, strict=True)])
        known, which = np.unique(codes, return_inverse=True)
        total = np.zeros(len(known), np.int64)
        np.add.at(total, which, uses)
        words = sent["length"][0].as_py() == 1
        once = np.arange(len(n)) == 0
        return pa.table({
            "block": sent["block"], "length": sent["length"], "range": sent["range"], "n": sent["n"],
            "counts": pa.array([squeeze(c) for c in np.split(total[which], np.cumsum(n)[:-1])], pa.binary()),
            "tokens": once * (words * int(total.sum())), "types": once * (words * int((total > 0).sum()))})

    sent = placed.select("block", "data").mapInArrow(
        send, "block long, length int, range int, n long, codes binary, uses binary")
    return sent.groupBy("length", "range").applyInArrow(
        add_up, "block long, length int, range int, n long, counts binary, tokens long, types long")


def word_chances(seen: list[np.ndarray], place: np.ndarray, tokens: int, types: int) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every token at the root, and after the tokens before it.

    ``seen[k]`` has the training count of the k + 1 tokens that end at each
    token, ``place`` each token's position in its text. An arc has the relative
    count of its word, less the failure arc's share, plus what the word gets by
    the failure arc. So the probabilities after every state sum to one."""
    root = (seen[0] + 1) / (tokens + types + 1)
    chance = root.copy()
    for k in range(1, len(seen)):
        at = np.flatnonzero(place >= k)
        at = at[seen[k - 1][at - 1] > 0]
        state = seen[k - 1][at - 1]
        failure = DISCOUNT * state**-0.25
        chance[at] = (1 - failure) * seen[k][at] / state + failure * chance[at]
    return root, chance


def score_texts(frame: DataFrame, training, key: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """(key, training, n_tokens, n_known, train_tokens, base_score, score) of
    every row.

    The model learns from the rows for which the column ``training`` holds.
    A-Z are lowered, words end at white space, and each text ends with an end
    token; a null text is empty. ``n_known`` counts tokens that occur in the
    training texts. ``base_score`` is the log10 probability by add-one word
    frequencies alone, ``score`` that by the automaton. Rows of a repeated key
    are scored each for itself.
    """
    spark = frame.sparkSession
    # Stored, since a later read of ``frame`` may be split into other blocks.
    placed = materialize(blocks(frame, key, text, training), scratch_path(spark, "blocks"))
    counts = materialize(count_sequences(placed, order), scratch_path(spark, "sequence-counts"))
    tokens, types = (x or 0 for x in counts.agg(F.sum("tokens"), F.sum("types")).first())

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        rows = _rows(texts["data"][0].as_buffer())
        words, first = text_tokens(rows["text"].combine_chunks())
        found = sorted(zip(*[known[c].to_pylist() for c in ("length", "range", "n", "counts")], strict=True))
        seen = []
        for length in range(1, order + 1):
            code, at = sequences(words, first, length)
            total = np.concatenate([np.zeros(0, np.int64), *[unsqueeze(c, n, np.int64) for k, _, n, c in found if k == length]])
            seen.append(np.zeros(len(words), np.int64))
            seen[-1][at + length - 1] = total[np.unique(code, return_inverse=True)[1]]
        starts = first[:-1]
        root, chance = word_chances(seen, np.arange(len(words)) - np.repeat(starts, np.diff(first)), tokens, types)
        return pa.table({
            "key": rows["key"], "training": rows["training"], "n_tokens": np.diff(first),
            "n_known": np.add.reduceat((seen[0] > 0).astype(np.int64), starts), "train_tokens": np.full(len(starts), tokens),
            "base_score": np.add.reduceat(np.log10(root), starts), "score": np.add.reduceat(np.log10(chance), starts)})

    return (placed.select("block", "data").groupBy("block")
            .cogroup(counts.select("block", "length", "range", "n", "counts").groupBy("block")).applyInArrow(
        score, "key long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("key", key))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them."""
    aside = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = score_texts(read_table(spark, data_dir, "documents"), ~aside)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")
