"""Near-duplicate documents by MinHash.

1. Each text becomes its set of word shingles, many universal hash minima of
   it, bands of those minima, and a short signature. Texts with equal sets are
   one class from here on, so copies cost nothing further.
2. Classes that agree on a band are candidates. In small buckets every pair is
   compared by signature; a large bucket is linked whole, to its smallest id.
   Alternating large-star and small-star turn the links into candidate groups.
3. Within a candidate group, links are confirmed on the full shingle sets.

The number of bands follows from the similarity asked for, so that a pair just
at it is missed with a chance of one in 100,000.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.llm.columnar import SPACED, ranges, shingles, whole_groups, word_chunks
from venuecast.llm.star_components import components
from venuecast.sources.tables import materialize, read_table, scratch_path

# Minima in a band, and the chance to miss a pair at the least similarity.
ROWS, MISSED = 6, 1e-5
SIGNATURE_BYTES = 48
# A pair is no candidate when its share of equal signature bytes is this far
# under the least similarity: over four standard deviations.
SIGNATURE_SLACK = 0.25
# Buckets up to this size are compared pair by pair on signatures.
SMALL_BUCKET = 32
# Shingles whose sets one task holds at a time while it confirms links.
BLOCK_SHINGLES = 2_000_000


def _hash_family(n: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20)
    return (draw.integers(0, 1 << 31, n, dtype=np.uint32) * 2 + 1).astype(np.uint32), \
        draw.integers(0, 1 << 32, n, dtype=np.uint32)


def band_count(percent: int) -> int:
    """Bands needed to find pairs of this similarity."""
    return max(SIGNATURE_BYTES // ROWS, int(np.ceil(np.log(MISSED) / np.log1p(-min(percent / 100, 0.999) ** ROWS))))


def minima(sets: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """``n`` hash minima of each non-empty set (rows of empty sets are zero)."""
    out = np.zeros((len(first) - 1, n), np.uint32)
    full = np.flatnonzero(np.diff(first))
    if not len(full):
        return out
    low = (sets >> np.uint64(32)).astype(np.uint32)
    mixed = np.empty_like(low)
    for k, (a, b) in enumerate(zip(*_hash_family(n), strict=True)):
        np.multiply(low, a, out=mixed)
        np.add(mixed, b, out=mixed)
        out[full, k] = np.minimum.reduceat(mixed, first[:-1][full])
    return out


def sketch(frame: DataFrame, key: str, text: str, width: int, n_bands: int) -> DataFrame:
    """(key, n_shingles, set_id, signature, bands) of every row."""

    def build(batches):
        for batch in batches:
            for low, high, hashes, starts in word_chunks(batch.column(1), SPACED):
                sets, first = shingles(hashes, starts, width)
                n = np.diff(first)
                least = minima(sets, first, n_bands * ROWS)
                total = np.concatenate([[np.uint64(0)], np.cumsum(sets)])
                twice = np.concatenate([[np.uint64(0)], np.cumsum(sets * sets)])
                set_id = np.stack([total[first[1:]] - total[first[:-1]], twice[first[1:]] - twice[first[:-1]]], 1)
                mixed = np.zeros((high - low, n_bands), np.uint64)
                for r in range(ROWS):
                    mixed = (mixed ^ least[:, r::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(29)
                mixed += np.arange(n_bands, dtype=np.uint64)
                signature = np.ascontiguousarray(least[:, :SIGNATURE_BYTES].astype(np.uint8))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, high - low), pa.array(n),
                    pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(16), len(n), [None, pa.py_buffer(np.ascontiguousarray(set_id))]).cast(pa.binary()),
                    pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(SIGNATURE_BYTES), len(n), [None, pa.py_buffer(signature)]).cast(pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, mixed.size + 1, n_bands, dtype=np.int32),
                                             mixed.view(np.int64).ravel()),
                ], names=["id", "n_shingles", "set_id", "signature", "bands"])

    return frame.select(F.col(key).cast("long").alias("id"), F.col(text)).mapInArrow(
        build, "id long, n_shingles long, set_id binary, signature binary, bands array<long>")


def _alike_in_bucket(batches, least: float):
    """Pairs within a bucket whose signatures agree on enough bytes."""
    for table in whole_groups(batches, ["band"]):
        band, ids = table["band"].to_numpy(), table["id"].to_numpy()
        bytes_ = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE_BYTES)
        for step in range(1, SMALL_BUCKET):
            at = np.flatnonzero(band[step:] == band[:-step])
            if not len(at):
                break
            alike = (bytes_[at] == bytes_[at + step]).mean(axis=1) >= least
            a, b = ids[at[alike]], ids[at[alike] + step]
            yield pa.RecordBatch.from_pydict({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def candidate_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) whose components hold every pair that shares a band and has
    a like signature. Buckets are counted before their rows are brought
    together, so no task gets an unbounded bucket."""
    bands = classes.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1")
    members = bands.join(shared, "band")
    large = members.where(f"n > {SMALL_BUCKET} and id <> least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    small = (members.where(f"n <= {SMALL_BUCKET}").select("id", "band")
             .join(classes.select("id", "signature"), "id")
             .repartition("band").sortWithinPartitions("band", "id")
             .select("band", "id", "signature").mapInArrow(
                 lambda batches: _alike_in_bucket(batches, percent / 100 - SIGNATURE_SLACK), "a long, b long"))
    return large.union(small).distinct()


def linked_sets(sets: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Component (smallest index) of each set when sets with Jaccard similarity
    of at least ``percent`` / 100 are linked. Exact.

    Two such sets share an element among the rarest few of each, so only those
    elements are looked up; sets that already have a component are not compared
    again."""
    n = np.diff(first)
    owner = np.repeat(np.arange(len(n)), n)
    _, element, count = np.unique(sets, return_inverse=True, return_counts=True)
    rarity = np.empty(len(count), np.int64)
    rarity[np.argsort(count, kind="stable")] = np.arange(len(count))
    element = rarity[element]
    element = element[np.lexsort((element, owner))]
    prefix = n - -(-n * percent // 100) + 1
    prefix[n == 0] = 0
    at = ranges(first[:-1], prefix)
    order = np.argsort(element[at], kind="stable")
    posted, poster = element[at][order], owner[at][order]
    label = np.full(len(n), -1)
    marked = np.zeros(len(count) + 1, bool)
    done, pruned = 0, 0
    for seed in range(len(n)):
        if label[seed] >= 0:
            continue
        label[seed] = seed
        stack = [seed]
        while stack:
            x = stack.pop()
            done += 1
            if done - pruned > (len(n) - pruned) // 2 + 16:
                open_ = label[poster] < 0
                posted, poster, pruned = posted[open_], poster[open_], done
            own = element[first[x]:first[x + 1]]
            low = np.searchsorted(posted, own[:prefix[x]], "left")
            near = poster[ranges(low, np.searchsorted(posted, own[:prefix[x]], "right") - low)]
            near = np.unique(near[label[near] < 0])
            if not len(near):
                continue
            marked[own] = True
            hits = marked[element[ranges(first[near], n[near])]]
            common = np.add.reduceat(hits, np.cumsum(n[near]) - n[near], dtype=np.int64)
            marked[own] = False
            linked = near[100 * common >= percent * (n[x] + n[near] - common)]
            label[linked] = seed
            stack.extend(linked.tolist())
    return label


def _confirm(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) within each ``block`` of texts."""

    def check(batches):
        for table in whole_groups(batches, ["part", "block"]):
            part, block, ids = (table[c].to_numpy() for c in ("part", "block", "id"))
            cuts = np.flatnonzero((part[1:] != part[:-1]) | (block[1:] != block[:-1])) + 1
            for low, high in zip([0, *cuts], [*cuts, len(ids)], strict=True):
                sets, n = [], [np.zeros(1, np.int64)]
                for _, _, hashes, starts in word_chunks(table["text"].slice(low, high - low).combine_chunks(), SPACED):
                    some, first = shingles(hashes, starts, width)
                    sets.append(some)
                    n.append(np.diff(first))
                label = linked_sets(np.concatenate(sets), np.cumsum(np.concatenate(n)), percent)
                moved = np.flatnonzero(label != np.arange(len(label)))
                yield pa.RecordBatch.from_pydict({"a": ids[low + moved], "b": ids[low + label[moved]]})

    return (rows.select("part", "block", "id", "text").repartition("part", "block")
            .sortWithinPartitions("part", "block", "id").mapInArrow(check, "a long, b long"))


def near_duplicates(frame: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) of every row.

    Texts are linked when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` / 100; A-Z are lowered and words end at
    white space. A text with fewer words, but not none, has one shingle of all
    its words; null texts and texts without words have no shingles and no
    links. ``component_id`` is the smallest key reachable over links, and
    ``kept`` holds for that row. Rows that repeat a key are returned as they
    are and share its component. Rows without a key are left out. Keys are
    integers; the result of an empty table is empty.
    """
    spark = frame.sparkSession
    frame = frame.where(F.col(key).isNotNull())
    sketches = materialize(sketch(frame, key, text, width, band_count(percent)), scratch_path(spark, "sketches"))
    full = sketches.where("n_shingles > 0")
    names = full.groupBy("set_id").agg(F.min("id").alias("class"))
    classes = materialize(full.join(names, "set_id").where("id = class").dropDuplicates(["id"])
                          .select("id", "n_shingles", "signature", "bands"), scratch_path(spark, "classes"))
    groups = components(candidate_links(classes, percent)).withColumnsRenamed({"node": "id", "component": "part"})
    groups = materialize(groups.join(classes.select("id", "n_shingles"), "id"), scratch_path(spark, "groups"))
    links = _confirmed_links(frame.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")),
                             groups, width, percent)
    merged = links.withColumnsRenamed({"node": "class", "component": "root"})
    own = names.join(merged, "class", "left").select("set_id", F.coalesce("root", "class").alias("root"))
    found = sketches.join(own, (sketches["set_id"] == own["set_id"]) & (sketches["n_shingles"] > 0), "left")
    component = F.coalesce("root", "id")
    return found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                        (component == F.col("id")).alias("kept"))


def _confirmed_links(texts: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) after links were confirmed on full sets.

    A group that fits one block is settled in one task. A larger one is dealt
    into random blocks twice, which joins nearly all that belongs together;
    what is still outside its largest component is then compared, block by
    block, with the whole group, so that no link is lost."""
    spark = texts.sparkSession
    sizes = groups.groupBy("part").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    large = sizes.where("blocks > 1")
    placed = texts.join(groups.select("id", "part"), "id").dropDuplicates(["id"])
    if large.isEmpty():
        first = _confirm(placed.withColumn("block", F.lit(0)), width, percent)
        return materialize(first.select(F.col("a").alias("node"), F.col("b").alias("component")),
                           scratch_path(spark, "confirmed"))
    placed = materialize(placed.join(sizes, "part"), scratch_path(spark, "grouped"))
    deals = F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    dealt = placed.withColumn("deal", F.explode(deals)).withColumn(
        "block", F.col("deal") * F.col("blocks") + F.pmod(F.xxhash64("id", "deal"), "blocks"))
    links = materialize(_confirm(dealt, width, percent), scratch_path(spark, "links"))
    found = components(links)
    state = (placed.where("blocks > 1").join(found, F.col("id") == F.col("node"), "left")
             .select("part", "id", "text", "blocks",
                     F.coalesce("component", "id").alias("root")))
    counted = state.groupBy("part", "root").count()
    main = counted.groupBy("part").agg(F.max_by("root", "count").alias("main"),
                                       (F.sum("count") - F.max("count")).alias("outside"), F.sum("count").alias("all"))
    state = state.join(main, "part").where("outside > 0").withColumn(
        "rests", F.ceil(F.col("blocks") * F.col("outside") / F.col("all")))
    rest = F.pmod(F.xxhash64("id", F.lit(2)), "rests")
    every = F.pmod(F.xxhash64("id", F.lit(3)), "blocks")
    pairs = state.select("part", "id", "text", F.explode(F.when(
        F.col("root") != F.col("main"),
        F.concat(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: rest * F.col("blocks") + j),
                 F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda i: i * F.col("blocks") + every)))
        .otherwise(F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda i: i * F.col("blocks") + every))
    ).alias("block")).distinct()
    return components(links.union(_confirm(pairs, width, percent)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity
    of at least 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)
