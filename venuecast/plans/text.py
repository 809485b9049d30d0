"""Review text jobs: frequent word pairs of the best and worst reviews,
lexicon entries that can never match, the word-count histogram and an
approximate yearly overview of the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.functions.dates import parse_day
from venuecast.functions.text import LEXICON_TOKEN_SHAPE, words
from venuecast.operators.joins import join_lookup
from venuecast.operators.profile import equal_width_histogram
from venuecast.operators.quantiles import quantiles
from venuecast.operators.topk import top_k_per_group
from venuecast.plans.sentiment import (
    DOMAIN,
    SCORE_REVIEW_LEXICONS_SQL,
    SQL_WORD,
    TEXTS_SQL,
    VALENCE,
    lexicon_sums,
    lexicon_weights,
    review_texts,
)
from venuecast.plans.venues import DEFAULT_CITY
from venuecast.sources.tables import read_table

STOP = "stop"
DOMAIN_STOP = "domain_stop"
# Stop words that are kept as the first word of a pair, so that negated
# phrases ("not good") survive stop-word removal.
KEPT_NEGATIONS = ["not", "no", "never"]
TOP_PAIRS = 20
HISTOGRAM_BINS = 50
# Relative standard deviation asked of the distinct-count sketches; the
# overview promises 5 % relative error, 2.5 standard deviations away.
SKETCH_RSD = 0.02


def stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """word -> is_stop, is_domain_stop (words on either list only)."""
    t = read_table(spark, data_dir, "lexicon_terms").filter(
        F.col("lexicon").isin(STOP, DOMAIN_STOP))
    return t.groupBy("word").agg(
        F.max((F.col("lexicon") == STOP).cast("int")).alias("is_stop"),
        F.max((F.col("lexicon") == DOMAIN_STOP).cast("int")).alias("is_domain_stop"))


def review_bigrams(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY,
                   top: int = TOP_PAIRS) -> DataFrame:
    """The ``top`` most frequent adjacent word pairs in reviews at or above
    the 90th percentile of the valence sum ('top') and at or below the 10th
    ('bottom'). Key grp, rank."""
    texts = review_texts(spark, data_dir, city)
    scored = texts.select("review_id", "text_clean").join(
        lexicon_sums(texts, lexicon_weights(spark, data_dir)), "review_id")
    p10, p90 = quantiles(scored, "sent_afinn", [0.1, 0.9])
    if p10 is None:
        return spark.createDataFrame([], "grp string, bigram string, n bigint, rank int")
    grp = (F.when(F.col("sent_afinn") >= F.lit(p90), F.array(F.lit("top")))
           .otherwise(F.array()))
    grp = F.array_union(grp, F.when(F.col("sent_afinn") <= F.lit(p10), F.array(F.lit("bottom")))
                        .otherwise(F.array().cast("array<string>")))
    t = words("text_clean")
    pairs = F.arrays_zip(F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0))).alias("w1"),
                         F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(1))).alias("w2"))
    picked = scored.select(F.explode(grp).alias("grp"), "text_clean").filter(
        F.col("text_clean").isNotNull())
    exploded = picked.select("grp", F.explode(F.when(F.size(t) >= 2, pairs)).alias("p")).select(
        "grp", F.col("p.w1").alias("word1"), F.col("p.w2").alias("word2"))
    stops = stop_lists(spark, data_dir)
    s1 = stops.select(F.col("word").alias("word1"), F.col("is_stop").alias("s1"),
                      F.col("is_domain_stop").alias("d1"))
    s2 = stops.select(F.col("word").alias("word2"), F.col("is_stop").alias("s2"),
                      F.col("is_domain_stop").alias("d2"))
    flagged = join_lookup(join_lookup(exploded, s1, "word1", "left"), s2, "word2", "left")
    keep = (~((F.coalesce("s1", F.lit(0)) == 1) & ~F.col("word1").isin(KEPT_NEGATIONS))
            & (F.coalesce("s2", F.lit(0)) == 0)
            & (F.coalesce("d1", F.lit(0)) == 0) & (F.coalesce("d2", F.lit(0)) == 0))
    counts = (flagged.filter(keep)
              .groupBy("grp", F.concat_ws(" ", "word1", "word2").alias("bigram"))
              .agg(F.count(F.lit(1)).alias("n")))
    ranked = top_k_per_group(counts, ["grp"], [F.col("n").desc()], top, ["bigram"])
    return ranked.select("grp", "bigram", "n", F.col("rank").cast("int"))


def unmatched_lexicon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valence and domain entries whose word fails the token shape rule."""
    t = read_table(spark, data_dir, "lexicon_terms")
    return t.filter(F.col("lexicon").isin(VALENCE, DOMAIN)
                    & ~F.col("word").rlike(LEXICON_TOKEN_SHAPE)).select(
        F.col("term_id").cast("bigint"), "lexicon", "word")


def review_length_histogram(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY,
                            bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Word-count histogram over [0, p99] in equal-width bins (the last bin
    closed), empty bins with n = 0; one bin when p99 is 0. Key bin."""
    counts = review_texts(spark, data_dir, city).select("word_count")
    (p99,) = quantiles(counts, "word_count", [0.99])
    if p99 is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    if p99 == 0:
        return (counts.filter(F.col("word_count") <= 0)
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(1).alias("bin"), F.lit(0.0).alias("lo"),
                        F.lit(0.0).alias("hi"), F.col("n").cast("bigint")))
    return equal_width_histogram(counts, "word_count", 0.0, float(p99), bins, spark)


def approx_panel_overview(spark: SparkSession, data_dir: str,
                          rsd: float = SKETCH_RSD) -> DataFrame:
    """Per review year: exact row count and sketch estimates of distinct
    venues and reviewers (HyperLogLog++; partial sketches merge before the
    shuffle, so the hot venue costs one register update per row)."""
    r = read_table(spark, data_dir, "reviews").select(
        "business_id", "user_id", parse_day("date").alias("d"))
    return (r.filter(F.col("d").isNotNull())
            .groupBy(F.year("d").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("business_id", rsd).alias("approx_venues"),
                 F.approx_count_distinct("user_id", rsd).alias("approx_reviewers")))


# Reference SQL (DuckDB) for the exact text jobs.

_NEG_SQL = ", ".join(f"'{w}'" for w in KEPT_NEGATIONS)

REVIEW_BIGRAMS_SQL = f"""
WITH s AS (SELECT r.review_id, r.text_clean, x.sent_afinn
           FROM ({TEXTS_SQL}) r JOIN ({SCORE_REVIEW_LEXICONS_SQL}) x USING (review_id)),
q AS (SELECT quantile_cont(sent_afinn, 0.1) AS p10, quantile_cont(sent_afinn, 0.9) AS p90 FROM s),
g AS (SELECT 'top' AS grp, text_clean FROM s, q WHERE sent_afinn >= p90
      UNION ALL SELECT 'bottom', text_clean FROM s, q WHERE sent_afinn <= p10),
t AS (SELECT grp, regexp_extract_all(lower(text_clean), '{SQL_WORD}') AS w
      FROM g WHERE text_clean IS NOT NULL),
p AS (SELECT grp, w[i] AS word1, w[i + 1] AS word2
      FROM (SELECT grp, w, unnest(range(1, len(w))) AS i FROM t)),
st AS (SELECT word FROM lexicon_terms WHERE lexicon = '{STOP}'),
ds AS (SELECT word FROM lexicon_terms WHERE lexicon = '{DOMAIN_STOP}'),
k AS (SELECT grp, word1 || ' ' || word2 AS bigram FROM p
      WHERE (word1 NOT IN (SELECT word FROM st) OR word1 IN ({_NEG_SQL}))
        AND word2 NOT IN (SELECT word FROM st)
        AND word1 NOT IN (SELECT word FROM ds) AND word2 NOT IN (SELECT word FROM ds)),
c AS (SELECT grp, bigram, COUNT(*) AS n FROM k GROUP BY grp, bigram)
SELECT grp, bigram, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY grp ORDER BY n DESC, bigram) AS rank FROM c)
WHERE rank <= {TOP_PAIRS}
"""

UNMATCHED_LEXICON_TERMS_SQL = f"""
SELECT term_id, lexicon, word FROM lexicon_terms
WHERE lexicon IN ('{VALENCE}', '{DOMAIN}') AND NOT regexp_full_match(word, '[a-z]+')
"""

REVIEW_LENGTH_HISTOGRAM_SQL = f"""
WITH c AS (SELECT word_count FROM ({TEXTS_SQL})),
q AS (SELECT quantile_cont(word_count, 0.99) AS p99 FROM c),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {HISTOGRAM_BINS} + 1)),
x AS (SELECT LEAST(CAST(floor(word_count / (p99 / {HISTOGRAM_BINS})) AS INTEGER) + 1,
                   {HISTOGRAM_BINS}) AS bin
      FROM c, q WHERE word_count <= p99)
SELECT b.bin, (b.bin - 1) * (p99 / {HISTOGRAM_BINS}) AS lo, b.bin * (p99 / {HISTOGRAM_BINS}) AS hi,
       CAST((SELECT COUNT(*) FROM x WHERE x.bin = b.bin) AS BIGINT) AS n
FROM b, q
"""
