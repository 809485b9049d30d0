"""Document fingerprints from closed syncmers, in DataFrame operations only.

A run of five words is chosen when its smallest word hash is that of its first
or last word. The choice depends on the run alone, not on its surroundings, so
an edit changes only the anchors it touches, and equal passages have equal
anchors wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuecast.sources.tables import materialize, read_table, scratch_path

RUN = 5
# Rows whose neighbours in id order one task looks up.
BLOCK_ROWS = 500_000


def word_hashes(text: Column) -> Column:
    """Hash of every white-space separated word, as an array."""
    return F.transform(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), lambda w: F.xxhash64(w))


def anchors(hashes: str) -> Column:
    """All closed syncmers of a column of word hashes, in text order: the hash in
    the upper 32 bits, twice the word position in the lower ones. A text with
    fewer words than a run, but not none, has one anchor of all its words."""
    at = [lambda i, k=k: F.get(hashes, i + k) for k in range(RUN)]

    def choose(i):
        edge = F.least(at[0](i), at[-1](i))
        placed = F.shiftleft(F.hash(*[a(i) for a in at]).cast("long"), 32) + i * 2
        return F.when(edge <= F.least(*[a(i) for a in at[1:-1]]), placed)

    n = F.size(hashes)
    return (F.when(n >= RUN, F.array_compact(F.transform(F.sequence(F.lit(0), F.greatest(n, F.lit(RUN)) - RUN), choose)))
            .when(n > 0, F.array(F.shiftleft(F.hash(F.col(hashes)).cast("long"), 32))).otherwise(F.array().cast("array<bigint>")))


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of all anchor places of two texts. A place matches one
    place of the other text with the same hash, in the order of their
    positions. Two texts without anchors are alike."""
    # The lowest bit tells the second text's places from the first's.
    places = F.sort_array(F.concat(F.col(a), F.transform(b, lambda p: p + 1)))

    def match(state, place):
        side = F.when(place.bitwiseAND(F.lit(1)) == 1, F.lit(-1)).otherwise(F.lit(1))
        waiting = F.when(state["hash"] == F.shiftright(place, 32), state["waiting"]).otherwise(F.lit(0))
        return F.struct(F.shiftright(place, 32).alias("hash"), (waiting + side).alias("waiting"),
                        (state["matched"] + (waiting * side < 0).cast("int")).alias("matched"))

    start = F.struct(F.lit(0).cast("long").alias("hash"), F.lit(0).alias("waiting"), F.lit(0).alias("matched"))
    # Places of both texts, and how many of them are pairs.
    n = F.size(a) + F.size(b)
    return F.when(n == 0, F.lit(1.0)).otherwise(F.aggregate(places, start, match, lambda s: s["matched"] / (n - s["matched"])))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as a string of sixteen hexadecimal digits per anchor: eight
    of its hash, eight of its word position."""
    low = F.lit(0xFFFFFFFF)
    return F.array_join(F.transform(fingerprint, lambda p: F.lpad(F.hex(
        p.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(F.shiftright(p.bitwiseAND(low), 1))), 16, "0")), "")


def next_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each row's keys and, as ``next_*``, those of the next row in descending
    order; the last row's next is the first.

    Rows are dealt into ranges of the first key (an integer), so no task sorts
    them all; only the first row of each range goes to its neighbour."""
    key = F.struct(*keys)
    low, high, n, top = rows.agg(F.min(keys[0]), F.max(keys[0]), F.count("*"), F.max(key)).first()
    ranges = 64 + n // BLOCK_ROWS
    width = max(1, -(-((high or 0) - (low or 0) + 1) // ranges))
    dealt = rows.withColumn("range", F.floor((F.lit(high or 0) - F.col(keys[0])) / width))
    order = [F.desc(k) for k in keys]
    within = Window.partitionBy("range").orderBy(*order)
    firsts = dealt.groupBy("range").agg(F.max(key).alias("head"))
    # One row per range: a few hundred to a few thousand.
    along = Window.orderBy("range")
    heads = firsts.select("range", F.lead("head").over(along).alias("after"))
    first = F.struct(*[F.lit(v).alias(k) for k, v in zip(keys, top or [None] * len(keys), strict=True)])
    return (dealt.withColumn("below", F.lead(key).over(within)).join(F.broadcast(heads), "range")
            .withColumn("next", F.coalesce("below", "after", first.cast(dealt.select(key).schema[0].dataType)))
            .select(*keys, *[F.col(f"next.{k}").alias(f"next_{k}") for k in keys]))


def compare_with_edit(frame: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of every text and of an edited text, whose last third is
    replaced by as many leading characters of the next text in descending key
    order, and their likeness to each other and to the next text's.

    Null texts are empty. Rows that repeat both key and text are returned once;
    rows without a key have no place in the order and are left out."""
    texts = (frame.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
             .withColumn("text_id", F.xxhash64("text")))
    keys = materialize(texts.select("id", "text_id", F.char_length("text").alias("n")).where("id is not null").distinct(),
                       scratch_path(frame.sparkSession, "keys"))
    order = next_rows(keys.select("id", "text_id"), ["id", "text_id"])
    asked = order.join(keys, ["id", "text_id"]).select(
        F.col("id").alias("for_id"), F.col("text_id").alias("for_text"), F.floor(F.col("n") / 3).cast("int").alias("cut"),
        F.col("next_id").alias("id"), F.col("next_text_id").alias("text_id"))
    given = texts.join(asked, ["id", "text_id"]).withColumn("hashes", word_hashes(F.col("text"))).select(
        F.col("for_id").alias("id"), F.col("for_text").alias("text_id"), "cut",
        F.expr("substring(text, 1, cut)").alias("tail"), anchors("hashes").alias("next_own"))
    edited = (texts.join(given, ["id", "text_id"])
              .withColumn("edited", F.expr("concat(substring(text, 1, char_length(text) - cut), tail)"))
              .withColumn("hashes", word_hashes(F.col("text"))).withColumn("edited_hashes", word_hashes(F.col("edited")))
              .select("id", "text_id", "text", "edited", "next_own", anchors("hashes").alias("own"),
                      anchors("edited_hashes").alias("other")))
    return edited.dropDuplicates(["id", "text_id"]).select(
        F.col("id").alias(key), F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), as_text("own").alias("fingerprint"),
        as_text("other").alias("edited_fingerprint"), likeness("own", "other").alias("near_edited"),
        likeness("own", "next_own").alias("near_next"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edit(read_table(spark, data_dir, "documents"))
