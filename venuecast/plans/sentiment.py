"""Review sentiment: lexicon sums, a rule-based compound polarity, the
weighted hybrid index, the venue-day KPI link and its statistics.

Lexicons come from the ``lexicon_terms`` table (one row per word and
lexicon). Tokens are lower-cased words of the cleaned review text; a token
takes part in lexicon sums only when it is made of the letters a-z alone,
so hyphenated lexicon entries can never match.

Scoring explodes each review into tokens, joins the (counted, bounded)
lexicon by broadcast and sums back per review_id. The token rows never
shuffle: the sum is a partial aggregate before the exchange on review_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.functions.distributions import t_critical, t_p_value
from venuecast.functions.text import LEXICON_TOKEN_SHAPE, words
from venuecast.operators.joins import join_lookup
from venuecast.operators.selection import percentiles
from venuecast.functions.text import WORD_PATTERN
from venuecast.plans.reviews import (
    CLEAN_REVIEW_ROWS_SQL,
    clean_review_rows,
    clean_reviews,
    restaurant_reviews,
    reviewers,
    with_reviewers,
)
from venuecast.plans.venues import DEFAULT_CITY, EXTRACT_RESTAURANTS_SQL
from venuecast.sources.tables import materialize, read_table, scratch_path, write_table

VALENCE = "valence"
DOMAIN = "domain"

MODIFIERS = "polarity_modifiers"
# Rule-based polarity: how far capitals and an exclamation mark move a value away
# from 0, the most marks that count, how much a booster counts one, two and three
# words before the scored one, and the normalisation of the compound score.
CAPITALS, EXCLAMATION, MOST_EXCLAMATIONS = 0.733, 0.292, 4
BOOSTER_SHARES = [1.0, 0.95, 0.9]
COMPOUND_ALPHA = 15.0
# A contrast word: scores before it count half, scores after it half again.
CONTRAST = "but"
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5

# Weights of the z-scored components of the hybrid index.
HYBRID_WEIGHTS = {"compound": 0.45, "sent_afinn": 0.25, "sent_custom": 0.30}


def lexicon_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """word -> valence score and domain weight (null where not listed)."""
    terms = read_table(spark, data_dir, "lexicon_terms").filter(
        F.col("lexicon").isin(VALENCE, DOMAIN))
    total = lambda lexicon: F.when(F.count_if(F.col("lexicon") == lexicon) > 0, F.coalesce(
        F.sum(F.when(F.col("lexicon") == lexicon, F.col("score"))), F.lit(0.0)))
    return terms.groupBy("word").agg(total(VALENCE).alias("valence"), total(DOMAIN).alias("domain"))


def word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lexicon_weights`` with the negations and boosters (kind, weight) that
    change the valence of words after them."""
    return lexicon_weights(spark, data_dir).join(read_table(spark, data_dir, MODIFIERS), "word", "full")


def review_texts(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Cleaned, de-duplicated reviews of one city's restaurants."""
    return clean_review_rows(restaurant_reviews(spark, data_dir, city))


def lexicon_sums(texts: DataFrame, lex: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """review_id, sent_afinn and sent_custom from review_id and text_clean; the
    columns ``keep`` go along, so that the texts are read once."""
    shaped = F.filter(words("text_clean"), lambda w: w.rlike(LEXICON_TOKEN_SHAPE))
    # The null word keeps reviews without listed words; other words end here.
    tokens = texts.select("review_id", *keep, F.explode(F.concat(shaped, F.array(F.lit(None).cast("string")))).alias("word"))
    scored = join_lookup(tokens, lex, "word", "left").where("word IS NULL OR valence IS NOT NULL OR domain IS NOT NULL")
    return scored.groupBy("review_id").agg(
        *[F.first(c).alias(c) for c in keep],
        F.coalesce(F.sum("valence"), F.lit(0.0)).cast("double").alias("sent_afinn"),
        F.coalesce(F.sum("domain"), F.lit(0.0)).cast("double").alias("sent_custom"))


def score_review_lexicons(spark: SparkSession, data_dir: str,
                          city: str = DEFAULT_CITY) -> DataFrame:
    """Per review: sum of valence-lexicon scores and of domain-lexicon
    weights over its word tokens (0 when none match). Key review_id."""
    return lexicon_sums(review_texts(spark, data_dir, city), lexicon_weights(spark, data_dir))


def _modified(scored: DataFrame, modifiers: DataFrame) -> DataFrame:
    """``scored`` with ``_value``: that of a word of the valence list after capitals and
    the modifiers among the three words before it, nearest first; else null."""
    value, sign = F.col("_value"), F.signum("_value")
    valued = F.when(~F.col("_plain"), F.col("valence"))
    out = scored.withColumn("_value", valued).withColumn("_value", value + F.when(F.col("_mixed") & _loud("_spelt"), sign * CAPITALS).otherwise(0.0))
    for back, share in enumerate(BOOSTER_SHARES, 1):
        near = modifiers.select(F.col("word").alias(f"_before{back}"), F.col("kind").alias("_kind"), F.col("weight").alias("_weight"))
        out = join_lookup(out, near, f"_before{back}", "left").withColumn("_value", F.when(
            F.col("_kind") == "booster", value + sign * F.col("_weight") * share).when(
            F.col("_kind") == "negation", value * F.col("_weight")).otherwise(value)).drop("_kind", "_weight", f"_before{back}")
    return out


def _loud(word: str) -> Column:
    return (F.upper(word) == F.col(word)) & (F.lower(word) != F.col(word))


def polarity_scores(texts: DataFrame, lists: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """review_id, the columns ``keep``, sent_afinn, sent_custom and compound, from
    one pass over the texts. review_id has no repeats.

    For the compound score, words stand between blanks, without the punctuation
    around them; ones that are only punctuation still count as places. A word of the
    valence list has its value. In capitals, where not every word is, it moves away
    from 0. Modifiers before it act on it. Values before the first contrast word are
    halved, those after it raised; exclamation marks move their sum away from 0. The
    score lies in (-1, 1): 0 without words of the valence list, null for a null text.

    Words are looked up in rows of their own, so a review's cost grows with its length."""
    none = F.array().cast("array<string>")
    bare = F.regexp_replace("text_clean", r"\p{Punct}+(?![^ ])|(?<![^ ])\p{Punct}+", "")
    read = texts.select("review_id", *keep, "text_clean", bare.alias("_bare")).select(
        "review_id", *keep, F.col("text_clean").isNotNull().alias("_text"), F.regexp_count("text_clean", F.lit("!")).alias("_marks"),
        "_bare", words("text_clean").alias("_tokens"), F.coalesce(F.split("_bare", " "), none).alias("_spoken"))
    quiet = (F.upper("_bare") != F.col("_bare")) | F.exists("_spoken", lambda w: F.lower(w) == w)
    about = ["review_id", *keep, "_text", "_marks", "_mixed", "_but"]
    read = read.withColumns({"_mixed": quiet, "_but": F.array_position(F.split(F.lower("_bare"), " "), CONTRAST) - 1}).select(
        *about, "_spoken", F.size("_tokens").alias("_n"), F.concat("_tokens", "_spoken", F.array(F.lit(None).cast("string"))).alias("_words"))
    # The null word keeps reviews without listed words; other words end here.
    found = read.select(*about, "_spoken", "_n", F.posexplode("_words").alias("_at", "_spelt")).withColumns(
        {"word": F.lower("_spelt"), "_plain": F.col("_at") < F.col("_n"), "_at": (F.col("_at") - F.col("_n")).cast("int")})
    before = {f"_before{k}": F.when(F.col("_at") >= k, F.lower(F.get("_spoken", F.col("_at") - k))) for k in (1, 2, 3)}
    scored = join_lookup(found.withColumns(before).drop("_spoken", "_n"), lists.drop("kind", "weight"), "word", "left").where(
        "word IS NULL OR valence IS NOT NULL OR domain IS NOT NULL")
    valued = _modified(scored, lists.where("valence IS NULL AND kind IS NOT NULL"))
    at, but = F.col("_at"), F.col("_but")
    part = F.when((but >= 0) & (at < but), BEFORE_CONTRAST).when((but >= 0) & (at > but), AFTER_CONTRAST).otherwise(1.0)
    shaped = F.col("_plain") & F.col("word").rlike(LEXICON_TOKEN_SHAPE)
    total = lambda c: F.coalesce(F.sum(F.when(shaped, F.col(c))), F.lit(0.0)).cast("double")
    sums = valued.groupBy("review_id", *keep, "_text", "_marks").agg(
        total("valence").alias("sent_afinn"), total("domain").alias("sent_custom"), F.coalesce(F.sum(F.col("_value") * part), F.lit(0.0)).alias("_sum"))
    s = F.col("_sum")
    sums = sums.withColumn("_sum", s + F.signum(s) * EXCLAMATION * F.least("_marks", F.lit(MOST_EXCLAMATIONS)))
    return sums.select("review_id", *keep, "sent_afinn", "sent_custom", F.when(F.col("_text"), s / F.sqrt(s * s + COMPOUND_ALPHA)).alias("compound"))


def review_compound_polarity(spark: SparkSession, data_dir: str,
                             city: str = DEFAULT_CITY) -> DataFrame:
    """Rule-based compound polarity in (-1, 1) per review. Key review_id."""
    return polarity_scores(review_texts(spark, data_dir, city), word_lists(spark, data_dir)).select("review_id", "compound")


def _zscore(df: DataFrame, cols: list[str]) -> dict:
    """Mean and sample sd of each column (one aggregate job)."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                 *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def with_hybrid_index(scores: DataFrame) -> DataFrame:
    """Add sentiment_final = sum of weight * z-score of each component; a
    component with zero (or undefined) spread contributes 0."""
    stats = _zscore(scores, list(HYBRID_WEIGHTS))
    total = F.lit(0.0)
    for c, w in HYBRID_WEIGHTS.items():
        mean, sd = stats[c]
        if mean is None or sd is None or sd == 0:
            z = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(c) - F.lit(mean)) / F.lit(sd)
        total = total + F.lit(w) * z
    return scores.withColumn("sentiment_final", total)


def review_sentiment(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """review_id, business_id, date, stars, compound, sent_afinn,
    sent_custom, sentiment_final for every cleaned review."""
    scores = polarity_scores(review_texts(spark, data_dir, city), word_lists(spark, data_dir), ("business_id", "date", "stars"))
    # Stored, since the index needs the means over all reviews first.
    return with_hybrid_index(materialize(scores, scratch_path(spark, "review-scores")))


def hybrid_sentiment_index(spark: SparkSession, data_dir: str,
                           city: str = DEFAULT_CITY) -> DataFrame:
    """Per review: compound, valence and domain scores and their weighted
    z-score composite. Key review_id."""
    return review_sentiment(spark, data_dir, city).select(
        "review_id", "compound", "sent_afinn", "sent_custom", "sentiment_final")


def enrich_clean_reviews(spark: SparkSession, data_dir: str, cleaned: DataFrame) -> DataFrame:
    """``cleaned``, a stored table of cleaned reviews, with reviewer figures and all
    sentiment scores. Reviews without a reviewer, text, date or stars stay."""
    scores = polarity_scores(cleaned.select("review_id", "text_clean"), word_lists(spark, data_dir))
    # Stored, since the index needs the means over all reviews first.
    scores = with_hybrid_index(materialize(scores, scratch_path(spark, "review-scores")))
    people = with_reviewers(cleaned, reviewers(spark, data_dir))
    figures = ["user_fans", "friends_count", "miss_user_fans", "miss_friends_count"]
    return people.join(scores, "review_id", "left").select(
        *cleaned.columns, *figures, "sent_afinn", "sent_custom", "compound", "sentiment_final")


def enriched_reviews(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """The full review table for analysis: cleaned reviews, their reviewers' fans and
    friends, all sentiment scores and the hybrid index. Key review_id."""
    cleaned = materialize(clean_reviews(spark, data_dir, city), scratch_path(spark, "clean-reviews"))
    return enrich_clean_reviews(spark, data_dir, cleaned)


def hybrid_sentiment_summary(spark: SparkSession, data_dir: str,
                             city: str = DEFAULT_CITY) -> DataFrame:
    """One-row summary of the hybrid index over all cleaned reviews."""
    return summarise_hybrid(hybrid_sentiment_index(spark, data_dir, city))


def summarise_hybrid(scores: DataFrame) -> DataFrame:
    """One row: mean and sd of the composite, share of missing compound
    scores, shares of zero valence and zero domain sums."""
    return scores.agg(
        F.avg("sentiment_final").alias("mean_sentiment_final"),
        F.stddev_samp("sentiment_final").alias("sd_sentiment_final"),
        F.avg(F.col("compound").isNull().cast("double")).alias("share_missing_compound"),
        F.avg((F.col("sent_afinn") == 0).cast("double")).alias("share_zero_afinn"),
        F.avg((F.col("sent_custom") == 0).cast("double")).alias("share_zero_custom"))


def write_hybrid_sentiment(spark: SparkSession, data_dir: str, out_dir: str,
                           city: str = DEFAULT_CITY) -> None:
    """Write the per-review index and its one-row summary as new tables."""
    written = write_table(hybrid_sentiment_index(spark, data_dir, city), f"{out_dir}/review_sentiment")
    write_table(summarise_hybrid(written), f"{out_dir}/review_sentiment_summary")


def daily_sentiment_kpi(spark: SparkSession, data_dir: str,
                        city: str = DEFAULT_CITY) -> DataFrame:
    """Per venue-day: review count, mean rating, mean valence sum and
    whether the mean rating is above the grand mean of daily ratings."""
    texts = review_texts(spark, data_dir, city).filter(
        F.col("date").isNotNull() & F.col("stars").isNotNull())
    sums = lexicon_sums(texts, lexicon_weights(spark, data_dir), ("business_id", "date", "stars"))
    daily = (sums
             .groupBy("business_id", "date")
             .agg(F.count(F.lit(1)).alias("n_reviews"),
                  F.avg("stars").alias("daily_stars"),
                  F.avg("sent_afinn").alias("daily_afinn")))
    grand = daily.agg(F.avg("daily_stars")).first()[0]
    high = F.lit(0) if grand is None else (F.col("daily_stars") > F.lit(grand)).cast("int")
    return daily.withColumn("kpi_high", high)


def sentiment_tier_summary(spark: SparkSession, data_dir: str,
                           city: str = DEFAULT_CITY) -> DataFrame:
    """Distribution of daily valence by KPI tier. Key kpi_high."""
    kpi = materialize(daily_sentiment_kpi(spark, data_dir, city), scratch_path(spark, "daily-sentiment"))
    x = F.col("daily_afinn")
    out = kpi.groupBy("kpi_high").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"), F.min(x).alias("min"), F.max(x).alias("max"))
    middle = percentiles(kpi, ["kpi_high"], "daily_afinn", [0.5, 0.25, 0.75], ["median", "q25", "q75"])
    return out.join(middle, "kpi_high", "left").select("kpi_high", "n", "mean", "median", "sd", "q25", "q75", "min", "max")


def welch_test(df: DataFrame, group: str, value: str, level: float = 0.95) -> DataFrame:
    """Welch two-sample t-test of ``value`` between ``group`` = 1 and 0.

    One row: mean_high, mean_low, t, df, p_value, ci_low, ci_high, note.
    A group with fewer than two values, or zero variance in both, gives
    note 'degenerate' and null statistics.
    """
    g, x = F.col(group), F.col(value)
    s = df.agg(*[F.avg(F.when(g == k, x)).alias(f"m{k}") for k in (1, 0)],
               *[F.var_samp(F.when(g == k, x)).alias(f"v{k}") for k in (1, 0)],
               *[F.count(F.when(g == k, x)).alias(f"n{k}") for k in (1, 0)])
    se2 = F.col("v1") / F.col("n1") + F.col("v0") / F.col("n0")
    bad = ((F.col("n1") < 2) | (F.col("n0") < 2) | F.coalesce(se2 == 0, F.lit(True)))
    t = (F.col("m1") - F.col("m0")) / F.sqrt(se2)
    dof = se2 * se2 / (F.pow(F.col("v1") / F.col("n1"), 2) / (F.col("n1") - 1)
                       + F.pow(F.col("v0") / F.col("n0"), 2) / (F.col("n0") - 1))
    s = s.select("m1", "m0", F.when(~bad, t).alias("t"), F.when(~bad, dof).alias("df"),
                 F.when(~bad, F.sqrt(se2)).alias("_se"), bad.alias("_bad"))
    crit = t_critical(0.5 + level / 2.0, F.col("df"))
    return s.select(
        F.col("m1").alias("mean_high"), F.col("m0").alias("mean_low"), "t", "df",
        t_p_value(F.col("t"), F.col("df")).alias("p_value"),
        (F.col("m1") - F.col("m0") - crit * F.col("_se")).alias("ci_low"),
        (F.col("m1") - F.col("m0") + crit * F.col("_se")).alias("ci_high"),
        F.when(F.col("_bad"), F.lit("degenerate")).alias("note"))


def sentiment_welch_test(spark: SparkSession, data_dir: str,
                         city: str = DEFAULT_CITY) -> DataFrame:
    """Welch test of daily valence between high and low KPI venue-days."""
    return welch_test(daily_sentiment_kpi(spark, data_dir, city), "kpi_high", "daily_afinn")


def simple_ols(df: DataFrame, y: str, x: str) -> DataFrame:
    """Least squares of y on x with intercept: two rows ('(Intercept)', x)
    with estimate, std_error, t_value, p_value (Student t, n-2 df) and
    r_squared. Rows with a null y or x are left out."""
    d = df.filter(F.col(y).isNotNull() & F.col(x).isNotNull())
    s = d.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
              F.var_samp(x).alias("vx"), F.var_samp(y).alias("vy"),
              F.covar_samp(x, y).alias("cxy"))
    n = F.col("n")
    sxx, syy, sxy = (n - 1) * F.col("vx"), (n - 1) * F.col("vy"), (n - 1) * F.col("cxy")
    slope = sxy / sxx
    s = s.select("n", "mx", "my", sxx.alias("sxx"), syy.alias("syy"), sxy.alias("sxy"),
                 slope.alias("b1"))
    rss = F.col("syy") - F.col("b1") * F.col("sxy")
    s = s.select("*", (F.col("my") - F.col("b1") * F.col("mx")).alias("b0"),
                 (rss / (n - 2)).alias("s2"),
                 F.when(F.col("syy") > 0, 1 - rss / F.col("syy")).alias("r2"))
    se0 = F.sqrt(F.col("s2") * (1 / n + F.col("mx") * F.col("mx") / F.col("sxx")))
    se1 = F.sqrt(F.col("s2") / F.col("sxx"))
    rows = F.array(
        F.struct(F.lit("(Intercept)").alias("term"), F.col("b0").alias("estimate"),
                 se0.alias("std_error")),
        F.struct(F.lit(x).alias("term"), F.col("b1").alias("estimate"),
                 se1.alias("std_error")))
    out = s.select(F.explode(rows).alias("r"), "n", "r2").select(
        "r.term", "r.estimate", "r.std_error", (n - 2).alias("_df"), "r2")
    tv = F.col("estimate") / F.col("std_error")
    return out.select("term", "estimate", "std_error", tv.alias("t_value"),
                      t_p_value(tv, F.col("_df")).alias("p_value"),
                      F.col("r2").alias("r_squared"))


def sentiment_rating_regression(spark: SparkSession, data_dir: str,
                                city: str = DEFAULT_CITY) -> DataFrame:
    """OLS of review stars on the valence sum, coefficient table."""
    texts = review_texts(spark, data_dir, city).filter(F.col("stars").isNotNull())
    return simple_ols(lexicon_sums(texts, lexicon_weights(spark, data_dir), ("stars",)), "stars", "sent_afinn")


# Reference SQL (DuckDB) for the lexicon sums and the venue-day KPI.

TEXTS_SQL = CLEAN_REVIEW_ROWS_SQL.format(extract=EXTRACT_RESTAURANTS_SQL)
SQL_WORD = WORD_PATTERN.replace("'", "''")

_SUMS_SQL = f"""
WITH t AS (SELECT review_id, unnest(regexp_extract_all(lower(text_clean), '{SQL_WORD}')) AS word
           FROM ({TEXTS_SQL})),
k AS (SELECT * FROM t WHERE regexp_full_match(word, '[a-z]+')),
x AS (SELECT review_id,
        SUM(score) FILTER (WHERE lexicon = '{VALENCE}') AS v,
        SUM(score) FILTER (WHERE lexicon = '{DOMAIN}') AS d
      FROM k JOIN lexicon_terms USING (word) GROUP BY review_id)
SELECT r.review_id, COALESCE(x.v, 0.0) AS sent_afinn, COALESCE(x.d, 0.0) AS sent_custom
FROM ({TEXTS_SQL}) r LEFT JOIN x USING (review_id)
"""

SCORE_REVIEW_LEXICONS_SQL = _SUMS_SQL

DAILY_SENTIMENT_KPI_SQL = f"""
WITH r AS (SELECT * FROM ({TEXTS_SQL}) WHERE date IS NOT NULL AND stars IS NOT NULL),
d AS (SELECT business_id, date, COUNT(*) AS n_reviews, AVG(stars) AS daily_stars,
             AVG(sent_afinn) AS daily_afinn
      FROM r JOIN ({_SUMS_SQL}) s USING (review_id) GROUP BY business_id, date)
SELECT *, CAST(daily_stars > (SELECT AVG(daily_stars) FROM d) AS INTEGER) AS kpi_high FROM d
"""

SENTIMENT_TIER_SUMMARY_SQL = f"""
SELECT kpi_high, COUNT(*) AS n, AVG(daily_afinn) AS mean,
       quantile_cont(daily_afinn, 0.5) AS median, STDDEV_SAMP(daily_afinn) AS sd,
       quantile_cont(daily_afinn, 0.25) AS q25, quantile_cont(daily_afinn, 0.75) AS q75,
       MIN(daily_afinn) AS min, MAX(daily_afinn) AS max
FROM ({DAILY_SENTIMENT_KPI_SQL}) GROUP BY kpi_high
"""
