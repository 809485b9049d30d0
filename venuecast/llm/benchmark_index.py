"""Benchmark decontamination with a distributed positional inverted index.

The index has one row per segment of about a megabyte of text: for every term
the test set can ask for, the sorted word positions of that term. A test
window is looked up from its rarest term: that term's positions, less its
place in the window, are the candidates, and the lists of the other terms,
adjusted by their places, strike out candidates until whole matches are left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.llm.columnar import ALPHANUMERIC, ranges, word_chunks
from venuecast.sources.tables import materialize, read_table, scratch_path

WINDOW = 10
# Test items are searched in blocks of about this many bytes of text; one
# block's terms and windows are sent to the executors.
ITEM_BLOCK_BYTES = 8 << 20
# Segments in a file of the stored index; a reader may hold all of them at once.
FILE_SEGMENTS = 32
# Candidate positions held at a time.
CANDIDATES = 1 << 21


def build_index(frame: DataFrame, key: str, text: str, terms: np.ndarray) -> DataFrame:
    """Index rows: the texts of a segment (keys, text checksums, first word of
    each) and the positions of all ``terms`` (sorted word hashes) in it."""

    def build(batches):
        for batch in batches:
            for low, high, hashes, first in word_chunks(batch.column(2), ALPHANUMERIC):
                at = np.minimum(np.searchsorted(terms, hashes), max(0, len(terms) - 1))
                known = np.flatnonzero(terms[at] == hashes) if len(terms) else np.zeros(0, np.int64)
                order = np.argsort(at[known], kind="stable")
                found, n = np.unique(at[known], return_counts=True)
                one = lambda x, kind: pa.array([x], pa.list_(kind))
                yield pa.RecordBatch.from_arrays([
                    one(batch.column(0).slice(low, high - low).to_numpy(zero_copy_only=False), pa.int64()),
                    one(batch.column(1).slice(low, high - low).to_numpy(), pa.int64()),
                    one(first.astype(np.int32), pa.int32()), one(terms[found].view(np.int64), pa.int64()),
                    one(n.astype(np.int32), pa.int32()), one(known[order].astype(np.int32), pa.int32()),
                ], names=["keys", "text_ids", "first", "terms", "counts", "positions"])

    return frame.select(F.col(key).cast("long"), F.xxhash64(text), F.col(text)).mapInArrow(
        build, "keys array<long>, text_ids array<long>, first array<int>, terms array<long>, "
               "counts array<int>, positions array<int>")


def _term_counts(index: DataFrame) -> dict[int, int]:
    """How often each indexed term occurs in the corpus; one entry per term of
    the test block."""
    pairs = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    return {r[0]: r[1] for r in pairs.groupBy("t.terms").agg(F.sum("t.counts")).collect()}


def _windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of ``width`` words (0 pads those of shorter items) and the
    item of each."""
    n = np.diff(first)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(n)), count)
    at = ranges(first[:-1], count)[:, None] + np.arange(width)
    inside = at < first[1:][owner][:, None]
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    return np.where(inside, padded[np.minimum(at, len(hashes))], np.uint64(0)), owner


def search_index(index: DataFrame, windows: np.ndarray, owner: np.ndarray, items: list[str],
                 slack: int = 0) -> DataFrame:
    """(key, text_id, item_id, first_word, last_word) of every stretch of a text
    that windows of an item cover.

    With ``slack`` 0 the words of a window stand consecutively; otherwise each
    may be up to ``slack`` words off its place relative to the rarest one."""
    frequency = _term_counts(index)
    vocabulary, at = np.unique(windows, return_inverse=True)
    at = at.reshape(windows.shape)
    counts = np.array([frequency.get(int(t), 0) for t in vocabulary.view(np.int64)])
    pad = windows == 0
    order = np.argsort(np.where(pad, np.iinfo(np.int64).max, counts[at]), axis=1, kind="stable")
    sizes = (~pad).sum(axis=1)
    ranked = np.take_along_axis(at, order, axis=1)
    possible = np.flatnonzero(counts[ranked[:, 0]] > 0) if len(ranked) else np.zeros(0, np.int64)
    ranked, order, sizes, owner = ranked[possible], order[possible], sizes[possible], owner[possible]

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                keys, texts, first, terms, n, positions = (batch.column(c)[row].values.to_numpy() for c in range(6))
                found = _search_segment(vocabulary, ranked, order, sizes, owner, first, terms.view(np.uint64), n,
                                        positions, slack)
                if found is not None:
                    text, item, low, high = found
                    yield pa.RecordBatch.from_pydict({
                        "key": keys[text], "text_id": texts[text], "item_id": pa.array([items[i] for i in item]),
                        "first_word": low, "last_word": high})

    return index.mapInArrow(search, "key long, text_id long, item_id string, first_word long, last_word long")


def _search_segment(vocabulary, ranked, order, sizes, owner, first, terms, n, positions, slack):
    length = int(first[-1]) + 1
    at = np.searchsorted(vocabulary, terms)
    here = np.zeros(len(vocabulary), np.int64)
    here[at] = n
    begins = np.zeros(len(vocabulary), np.int64)
    begins[at] = np.cumsum(n) - n
    posted = np.repeat(at, n) * length + positions
    live = np.flatnonzero(here[ranked[:, 0]])
    matches = []
    while len(live):
        expected = np.cumsum(here[ranked[live, 0]])
        cut = max(1, int(np.searchsorted(expected, CANDIDATES, "right")))
        some, live = live[:cut], live[cut:]
        number = here[ranked[some, 0]]
        window = np.repeat(some, number)
        anchor = positions[ranges(begins[ranked[some, 0]], number)].astype(np.int64)
        low, high = anchor.copy(), anchor.copy()
        for level in range(1, ranked.shape[1]):
            asked = level < sizes[window]
            place = anchor + order[window, level] - order[window, 0]
            base = ranked[window, level] * length
            hit = np.searchsorted(posted, base + np.maximum(place - slack, 0))
            hit = posted[np.minimum(hit, len(posted) - 1)] - base
            ok = ~asked | ((hit >= place - slack) & (hit <= np.minimum(place + slack, length - 1)))
            low = np.where(asked, np.minimum(low, hit), low)[ok]
            high = np.where(asked, np.maximum(high, hit), high)[ok]
            window, anchor = window[ok], anchor[ok]
            if not len(window):
                break
        text = np.searchsorted(first, low, "right") - 1
        whole = high < first[text + 1] if len(text) else np.zeros(0, bool)
        matches.append(np.stack([text, owner[window], low, high])[:, whole])
    if not matches:
        return None
    text, item, low, high = np.concatenate(matches, axis=1)
    if not len(text):
        return None
    order_ = np.lexsort((low, item, text))
    text, item, low, high = text[order_], item[order_], low[order_], high[order_]
    group = np.cumsum(np.r_[False, (text[1:] != text[:-1]) | (item[1:] != item[:-1])])
    reach = np.maximum.accumulate(high + group * length) - group * length
    starts = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (low[1:] > reach[:-1] + 1)])
    text, item = text[starts], item[starts]
    last = reach[np.r_[starts[1:] - 1, len(reach) - 1]]
    return text, item, low[starts] - first[text], last - first[text]


def find_passages(frame: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", width: int = WINDOW,
                  slack: int = 0) -> tuple[DataFrame, DataFrame]:
    """Where windows of ``width`` consecutive words of ``items`` stand in the
    texts of ``frame``.

    Returns (key, text_id, n_words) of every row, and the matches as
    ``search_index`` gives them. A-Z are lowered; words are runs of letters,
    digits and non-ASCII characters. An item with fewer words, but not none, is
    one window. Null texts have no words and match nothing; item ids are
    returned as strings, null as the empty one. The test items are read in
    blocks of bounded size, the corpus once per block.
    """
    spark = frame.sparkSession
    size = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = 1 + size // ITEM_BLOCK_BYTES
    texts, found = None, None
    for block in range(blocks):
        part: pd.DataFrame = (items.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == block)
                              .select(F.coalesce(F.col(item_key).cast("string"), F.lit("")).alias("id"),
                                      F.col(item_text).alias("text")).where("text is not null").toPandas())
        hashes, first = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, _, some, starts in word_chunks(pa.array(part["text"], pa.large_string()), ALPHANUMERIC):
            hashes.append(some)
            first.append(np.diff(starts))
        hashes, first = np.concatenate(hashes), np.cumsum(np.concatenate(first))
        index = materialize(build_index(frame, key, text, np.unique(hashes)), scratch_path(spark, "postings"), FILE_SEGMENTS)
        if texts is None:
            texts = index.select(F.explode(F.arrays_zip("keys", "text_ids", F.transform(
                F.sequence(F.lit(1), F.size("first") - 1), lambda i: F.get("first", i) - F.get("first", i - 1)
            ).alias("n"))).alias("t")).select(
                F.col("t.keys").alias("key"), F.col("t.text_ids").alias("text_id"), F.col("t.n").cast("long").alias("n_words"))
        matches = search_index(index, *_windows(hashes, first, width), part["id"].tolist(), slack)
        found = matches if found is None else found.union(matches)
    return texts, found


def contamination(frame: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", width: int = WINDOW) -> DataFrame:
    """(key, text_id, n_words, n_hit, n_items, items, contaminated) of every row:
    words inside a test window, and the sorted ids of the items found."""
    texts, found = find_passages(frame, items, key, text, item_key, item_text, width)
    spans = found.groupBy("key", "text_id").agg(
        F.array_sort(F.collect_set(F.struct("first_word", "last_word"))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["last_word"] - F.greatest(done["end"], s["first_word"] - 1))).alias("n"),
            F.greatest(done["end"], s["last_word"]).alias("end")), lambda done: done["n"])
    hits = spans.select("key", "text_id", covered.alias("hit"), "items")
    return texts.join(hits, [texts["key"].eqNullSafe(hits["key"]), texts["text_id"] == hits["text_id"]], "left").select(
        texts["key"].alias(key), texts["text_id"], "n_words", F.coalesce("hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("hit").isNotNull().alias("contaminated"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
