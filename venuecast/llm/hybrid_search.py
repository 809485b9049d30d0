"""Ranked lexical search over whole texts, by accumulators and skipping.

The index has one row per segment of neighbouring texts: for every term the
texts that hold it and how often. It answers any set of queries.

Within a segment a query's terms have short and long lists of texts. The short
ones are added up term at a time; their sums become one more list, whose largest
sum bounds it. This list and the long ones are then gone through text by text:
lists whose bounds together can't reach the score of the k-th best text so far
open no text of their own, and are only looked up, from the highest bound on,
for texts that others have opened and that can still get in.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuecast.llm.columnar import ALPHANUMERIC, key_column, key_numbers, ranges, word_chunks
from venuecast.sources.tables import materialize, read_table, scratch_path

BEST = 20
# Bytes of text in a segment of the index; a longer text is one alone.
SEGMENT_BYTES = 4 << 20
# Segments in a file of the stored index; a reader may hold all of them at once.
FILE_SEGMENTS = 8
# Queries are searched in blocks of about this many bytes of text, whose terms
# are sent to the executors.
QUERY_BLOCK_BYTES = 4 << 20
# A short list holds at most this share of a segment's texts.
SHORT = 1 / 16


def build_index(frame: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Segments: the texts' keys and numbers of terms, and for every term (in
    order of its hash) how many texts hold it, which ones, and how often."""

    def build(batches):
        for batch in batches:
            keys = key_numbers(batch.column(0))
            for low, high, hashes, first in word_chunks(batch.column(1), ALPHANUMERIC, SEGMENT_BYTES):
                terms, at = np.unique(hashes, return_inverse=True)
                owner = np.repeat(np.arange(high - low), np.diff(first))
                places, uses = np.unique(at * (high - low) + owner, return_counts=True)
                one = lambda x, kind: pa.array([np.asarray(x)], pa.list_(kind))
                yield pa.RecordBatch.from_arrays([
                    one(keys[low:high], pa.int64()), one(np.diff(first), pa.int64()), one(terms.view(np.int64), pa.int64()),
                    one(np.bincount(places // (high - low), minlength=len(terms)).astype(np.int32), pa.int32()),
                    one((places % (high - low)).astype(np.int32), pa.int32()), one(uses.astype(np.int32), pa.int32()),
                ], names=["keys", "lengths", "terms", "counts", "texts", "uses"])

    return frame.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(
        build, "keys array<long>, lengths array<long>, terms array<long>, counts array<int>, texts array<int>, uses array<int>")


def _holding(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many texts hold each of these terms."""

    def count(batches):
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                known, counts = (batch.column(c)[row].values.to_numpy() for c in range(2))
                at, here = _places(known.view(np.uint64), terms)
                total[here] += counts[at[here]]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": used, "n": total[used]})

    rows = index.select("terms", "counts").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(len(terms), np.int64)
    for r in rows:
        found[r["at"]] = r["n"]
    return found


def _places(known: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each term stands among the sorted ``known`` ones, and which do."""
    at = np.minimum(np.searchsorted(known, terms), max(0, len(known) - 1))
    return at, np.flatnonzero(known[at] == terms) if len(known) else np.zeros(0, np.int64)


def _search_lists(lists, gains, begins, sizes, tops, factors, n_texts, least):
    """(text, score) of all texts that may score ``least`` or more.

    ``lists`` and ``gains`` hold the texts of all terms and what a text gets for
    each; a query's term has a range of them, its highest gain and a factor."""
    order = np.argsort(sizes, kind="stable")
    short = order[sizes[order] <= max(1, n_texts * SHORT)]
    at = ranges(begins[short], sizes[short])
    texts, first = np.unique(lists[at], return_inverse=True)
    sums = np.zeros(len(texts), np.int64)
    np.add.at(sums, first, gains[at] * np.repeat(factors[short], sizes[short]))
    long = order[len(short):]
    bounds = tops[long] * factors[long]
    by_bound = np.argsort(bounds, kind="stable")
    long, bounds = long[by_bound], bounds[by_bound]
    # The sums are a list like the others; those at the front open no text.
    top = int(sums.max(initial=0))
    at_sums = int(np.searchsorted(bounds, top))
    reachable = np.cumsum(np.insert(bounds, at_sums, top))
    opening = int(np.searchsorted(reachable, max(1, least)))
    opened = [texts] if at_sums >= opening else []
    opened += [lists[begins[t]:begins[t] + sizes[t]] for k, t in enumerate(long) if k + (k >= at_sums) >= opening]
    if not opened:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    candidates = np.unique(np.concatenate(opened)) if len(opened) > 1 else opened[0]
    scores = np.zeros(len(candidates), np.int64)
    if len(texts):
        place, here = _places(texts, candidates)
        scores[here] = sums[place[here]]
    rest = int(bounds.sum())
    for t, bound in zip(long[::-1].tolist(), bounds[::-1].tolist(), strict=True):
        open_ = scores + rest >= least
        candidates, scores = candidates[open_], scores[open_]
        place, here = _places(lists[begins[t]:begins[t] + sizes[t]], candidates)
        scores[here] += gains[begins[t] + place[here]] * factors[t]
        rest -= bound
    return candidates, scores


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The k best columns (score, key), equal scores by ascending key."""
    return found[:, np.lexsort((found[1], -found[0]))[:k]]


def search_index(index: DataFrame, queries: DataFrame, query_key: str, query_text: str = "text", k: int = BEST) -> DataFrame:
    """(query, rank, key, score) of each query's k best texts in ``index``.

    A text's score is the sum over the query's terms, repeats included, of
    ``w * (1e9 * tf div (1000 * tf + 12 * m))``: tf is how often the text holds
    the term, w falls with the number of texts that do, and m grows with the
    text's length against the mean. Only scores above 0 count.
    """
    n_texts, n_terms = (x or 0 for x in index.select(F.explode("lengths").alias("n")).where("n > 0")
                        .agg(F.count("*"), F.sum("n")).first())
    size = queries.agg(F.sum(F.octet_length(query_text))).first()[0] or 0
    blocks, out = 1 + size // QUERY_BLOCK_BYTES, None
    kind = queries.schema[query_key].dataType
    for block in range(blocks):
        part = (queries.where(F.pmod(F.xxhash64(query_key, query_text), F.lit(blocks)) == block)
                .select(F.col(query_key).alias("id"), F.col(query_text).cast("string").alias("text")).collect())
        some = _search_block(index, [r["text"] for r in part], n_texts, n_terms, k)
        names = index.sparkSession.createDataFrame([(at, r["id"]) for at, r in enumerate(part)],
                                                   f"at long, query {kind.simpleString()}")
        # One row per query of a block, whose size is bounded.
        some = some.join(F.broadcast(names), "at").select("query", "rank", "key", "score")
        out = some if out is None else out.union(some)
    return out


def _search_block(index: DataFrame, texts: list[str], n_texts: int, n_terms: int, k: int) -> DataFrame:
    asked = [np.zeros(0, np.uint64)] * len(texts)
    for low, high, hashes, first in word_chunks(pa.array(texts, pa.large_string()), ALPHANUMERIC):
        asked[low:high] = np.split(hashes, first[1:-1])
    vocabulary, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *asked]), return_inverse=True)
    holding = _holding(index, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    # Each query's different terms and how often it has them.
    terms = [np.unique(own, return_counts=True) for own in np.split(at, np.cumsum([len(a) for a in asked])[:-1])] if texts else []

    def search(batches):
        best = [np.zeros((2, 0), np.int64) for _ in terms]
        for batch in batches:
            for row in range(batch.num_rows):
                keys, lengths, known, counts, lists, uses = (batch.column(c)[row].values.to_numpy() for c in range(6))
                place, here = _places(known.view(np.uint64), vocabulary)
                if not len(here):
                    continue
                norm = 75 + 25 * lengths * n_texts // n_terms
                uses = uses.astype(np.int64)
                gains = 1_000_000_000 * uses // (1000 * uses + 12 * norm[lists])
                begins = np.cumsum(counts) - counts
                tops = np.maximum.reduceat(gains, begins)[place]
                here_ = np.zeros(len(vocabulary), bool)
                here_[here] = True
                for q, (own, n) in enumerate(terms):
                    own, n = own[here_[own]], n[here_[own]]
                    if not len(own):
                        continue
                    at = place[own]
                    least = int(best[q][0, -1]) if best[q].shape[1] == k else 1
                    text, scores = _search_lists(lists, gains, begins[at], counts[at].astype(np.int64), tops[own],
                                                 weights[own] * n, len(keys), least)
                    new = scores >= max(1, least)
                    if new.any():
                        best[q] = _best(np.concatenate([best[q], [scores[new], keys[text[new]]]], axis=1), k)
        found = np.concatenate([np.zeros((2, 0), np.int64), *best], axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(terms)), [b.shape[1] for b in best])), key_column(found[1]), pa.array(found[0])],
            names=["at", "key", "score"])

    order = Window.partitionBy("at").orderBy(F.desc("score"), F.asc_nulls_first("key"))
    return (index.mapInArrow(search, "at long, key long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def rank_texts(frame: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id",
               query_text: str = "text", k: int = BEST) -> DataFrame:
    """(query, rank, key, score): the k best texts of ``frame`` for each query.

    Terms are runs of letters, digits and non-ASCII characters; only A-Z are
    lowered. A null text has none and is never found; a query without terms, or
    whose terms no text holds, has no rows. Equal scores are ordered by key, a
    null key first. Rows with the same key, and repeated queries, stand each for
    themselves. Other columns are not read. Without texts or queries the result
    is empty.
    """
    index = materialize(build_index(frame, key, text), scratch_path(frame.sparkSession, "term-lists"), FILE_SEGMENTS)
    return search_index(index, queries, query_key, query_text, k)


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    found = rank_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")
