"""Licence notices by diagonal voting, in DataFrame operations only.

Every pair of neighbouring words is hashed and joined with the word pairs of
known notices. A match votes for its diagonal: the place where the notice would
start. Votes on neighbouring diagonals are merged, so that an inserted or
missing word does not break a notice, and a span counts when enough of the
notice stands in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuecast.sources.tables import read_table

# Short phrases that must stand word for word, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Wording of common licence notices and mentions, with their labels.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except "
    "in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license as published by the free software foundation": "gpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    # The whole text of two licences.
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
    PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
    WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
    OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
    OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
    SOFTWARE.""": "isc",
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY
    THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
    THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
    COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
    DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
    OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
    TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE.""": "bsd-3",
}
# Share of a notice's word pairs that must be found.
COVERAGE = 0.8
# The diagonals of a span lie at most this far apart, or a fifth of the notice.
NEIGHBOURS = 2
# Places of a notice that one number can hold, a bit each.
BITS = 63

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _pair_hashes(words):
    """Hash of each word with the next one; the last word has none to go with."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                      F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def _words(text):
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), SEPARATORS), "")


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(pair, template, label, exact, length, place) of all template word pairs,
    and one row of pair 0 that every text matches once."""
    rows = [(k, text, label, k < len(phrases)) for k, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    words = spark.createDataFrame(rows, "template int, wording string, label string, exact boolean").select(
        "*", _words("wording").alias("words"))
    pairs = words.select("template", "label", "exact", (F.size("words") - 1).alias("length"),
                         F.posexplode(_pair_hashes(F.col("words"))).alias("place", "pair"))
    every = spark.range(1).select(F.lit(-1).alias("template"), F.lit("").alias("label"), F.lit(False).alias("exact"),
                                  F.lit(0).alias("length"), F.lit(0).alias("place"), F.lit(0).cast("long").alias("pair"))
    return pairs.unionByName(every)


def find_licenses(frame: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """(key, n_words, n_base, first_word, last_word, base_labels, labels, score)
    of every row.

    ``n_base`` counts all places of the exact phrases; first and last word are
    the smallest and largest of their starts. ``labels`` adds the labels of
    notices of which at least 80 % of the word pairs stand on neighbouring
    diagonals; ``score`` is the largest such share (1 for an exact phrase).
    Labels are distinct, sorted and comma-joined. A null text is empty: no
    words, no labels, score 0. Repeated rows are each returned. A phrase or
    notice has two words at least. An empty table gives an empty result.
    """
    numbers = range(1 + max((len(w.split()) for w in [*phrases, *notices]), default=0) // BITS)
    words = frame.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"),
                         _words(F.coalesce(text, F.lit(""))).alias("words"))
    pairs = words.select("key", "text_id", F.size("words").cast("long").alias("n_words"),
                         F.concat(F.array(F.lit(0).cast("long")), _pair_hashes(F.col("words"))).alias("pairs"))
    # The template table has a fixed size of a few hundred rows.
    votes = (pairs.select("key", "text_id", "n_words", F.posexplode("pairs").alias("at", "pair"))
             .join(F.broadcast(_templates(frame.sparkSession, phrases, notices)), "pair")
             .select("key", "text_id", "n_words", "template", "label", "exact", "length",
                     (F.col("at") - 1 - F.col("place")).alias("diagonal"), "place"))
    by_text = votes.repartition("key", "text_id")
    held = lambda k: F.when(F.floor(F.col("place") / BITS) == k, F.expr(f"shiftleft(1L, place % {BITS})")).otherwise(F.lit(0))
    lines = by_text.groupBy("key", "text_id", "n_words", "template", "label", "exact", "length", "diagonal").agg(
        *[F.bit_or(held(k)).alias(f"places{k}") for k in numbers], F.count("*").alias("votes"))
    # Each diagonal is judged with those shortly after it: a notice with a word
    # more or less goes on there. What lies further off doesn't count for it.
    drift = F.greatest(F.lit(NEIGHBOURS), F.floor(F.col("length") / 5))
    near = Window.partitionBy("key", "text_id", "template").orderBy("at").rangeBetween(0, 1000)
    spans = lines.withColumn("at", F.floor(F.col("diagonal") * 1000 / drift)).withColumns(
        {f"merged{k}": F.when(F.col("exact"), F.col(f"places{k}")).otherwise(F.bit_or(f"places{k}").over(near)) for k in numbers})
    share = F.when(F.col("length") > 0, sum(F.bit_count(f"merged{k}") for k in numbers) / F.col("length"))
    start = F.col("diagonal")
    base = F.col("exact") & (share == 1)
    other = ~F.col("exact") & (share >= COVERAGE)
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = spans.groupBy("key", "text_id", "n_words").agg(
        F.max(F.when(F.col("template") == -1, F.col("votes"))).alias("copies"),
        F.count_if(base).alias("n_base"), F.min(F.when(base, start)).cast("long").alias("first_word"),
        F.max(F.when(base, start)).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        joined(F.collect_set(F.when(base | other, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(base | other, share)), F.lit(0.0)).alias("score"))
    return found.select(F.col("key").alias(key), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
                        "score", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).drop("copy")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return find_licenses(read_table(spark, data_dir, "documents"))
