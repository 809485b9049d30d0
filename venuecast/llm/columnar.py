"""Texts as byte columns: word boundaries and 64-bit word hashes computed for
a whole Arrow batch at once, with numpy instead of a Python loop per word.

A text column of an Arrow batch is one byte array plus offsets. Words are runs
of bytes of one class; their hash is the difference of a running polynomial
sum, so its cost does not depend on the number of words. Two different words
get the same hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; bounds the memory of the numpy columns.
# A longer text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def byte_class(separators: bytes) -> np.ndarray:
    """A table that says for each byte whether it can stand in a word."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


# Words end at white space (blank, tab to carriage return).
SPACED = byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")
# Words end at every ASCII byte that is neither a digit nor a lower-case letter
# (upper case is lowered first).
ALPHANUMERIC = byte_class(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (one more than texts) of a text column; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES, rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have at most ``limit`` bytes (or are one
    longer text) and at most ``rows`` texts."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1
        high = min(max(high, low + 1), low + rows, n)
        yield low, high
        low = high


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0], _POWERS[1]


_POWERS = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and for each text the index
    of its first word (one more entry than texts). A-Z are lowered."""
    data = LOWER[data]
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = inside[data]
    borders = np.zeros(len(data) + 1, bool)
    borders[offsets] = True
    starts = np.flatnonzero(in_word[1:-1] & (~in_word[:-2] | borders[:-1]))
    ends = np.flatnonzero(in_word[1:-1] & (~in_word[2:] | borders[1:])) + 1
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def word_chunks(column: pa.Array, inside: np.ndarray, limit: int = CHUNK_BYTES):
    """For each chunk of a text column: first text, last text (exclusive), word
    hashes, first word of each text."""
    data, offsets = text_bytes(column)
    for low, high in chunks(offsets, limit):
        part = offsets[low:high + 1]
        yield low, high, *words(data[part[0]:part[-1]], part - part[0], inside)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` consecutive words per text: sorted hashes
    within each text, and the index of each text's first shingle. A text with
    fewer words, but not none, has one shingle of all of them."""
    counts = np.diff(first)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[:-1][owner]
    left = np.minimum(first[1:][owner] - at, width)
    out = left.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        out = mix(out * np.uint64(_BASE) + np.where(k < left, padded[at + k], np.uint64(0)))
    order = np.lexsort((out, owner))
    out, owner = out[order], owner[order]
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[keep], np.searchsorted(owner[keep], np.arange(len(counts) + 1))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All indices start, start + 1, ... of several ranges, one after another."""
    total = int(counts.sum())
    return np.arange(total) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that never cut a group of equal keys.

    Memory is bounded by one batch plus one group, so callers keep their
    groups bounded."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        changed = np.zeros(table.num_rows, bool)
        for key in keys:
            values = table[key].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        first = tuple(table[k][0].as_py() for k in keys)
        changed[0] = last is not None and first != last
        cuts = np.flatnonzero(changed)
        if len(cuts):
            held.append(table.slice(0, cuts[-1]))
            yield pa.concat_tables(held).combine_chunks()
            held = []
            table = table.slice(cuts[-1])
        held.append(table)
        last = tuple(table[k][table.num_rows - 1].as_py() for k in keys)
    if held:
        yield pa.concat_tables(held).combine_chunks()


# Stands for a missing key among whole numbers, and sorts before all of them.
NO_KEY = np.iinfo(np.int64).min


def key_numbers(column: pa.Array) -> np.ndarray:
    """A column of whole numbers as numpy values, null as ``NO_KEY``."""
    return pc.fill_null(column, NO_KEY).to_numpy(zero_copy_only=False)


def key_column(keys: np.ndarray) -> pa.Array:
    """The column that ``key_numbers`` was given."""
    return pa.array(keys, pa.int64(), mask=keys == NO_KEY)


def whole_vectors(column: pa.Array, scale: int, width: int = 0) -> np.ndarray:
    """Vectors as rows of the whole numbers ``floor(scale * component)``, padded
    with zeros to the longest of them, or to ``width``. Numbers are held within
    2**26, so that sums of their products fit 64 bits."""
    size = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(size), max(width, int(size.max(initial=0)))), np.int64)
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    owner = np.repeat(np.arange(len(size)), size)
    out[owner, np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = np.clip(flat, -(1 << 26), 1 << 26)
    return out
