"""Review feed jobs: validation, de-duplication and cleaning, reviewer
enrichment, friend counts and key audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuecast.functions.dates import parse_day, parse_timestamp
from venuecast.functions.text import list_items, squish, word_count
from venuecast.operators.profile import key_audit
from venuecast.operators.quantiles import iqr_flags
from venuecast.plans.venues import DEFAULT_CITY, EXTRACT_RESTAURANTS_SQL, extract_restaurants
from venuecast.sources.lists import explode_checkin_lists
from venuecast.sources.tables import has_table, read_table

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "date", "text",
                  "useful", "funny", "cool", "landed_at"]
VOTE_COLUMNS = ["stars", "useful", "funny", "cool"]

REVIEWER_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("member_since", T.StringType()),
    T.StructField("fans", T.LongType()),
    T.StructField("friends", T.StringType()),
    T.StructField("average_stars", T.DoubleType()),
])


# Tie-break among deliveries of one review with the same landing time:
# text comes last, so the order without text is a prefix of the full order
# and de-duplicating a projection without text picks the same values.
REVIEW_TIEBREAK = ["user_id", "business_id", "stars", "date", "useful", "funny", "cool", "text"]
# Columns the day-level rollups need; text is not among them.
REVIEW_FACTS = ["review_id", "user_id", "business_id", "stars", "date",
                "useful", "funny", "cool", "landed_at"]


def latest_per_key(df: DataFrame, key: str = "review_id", order: str = "landed_at",
                   tiebreak: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Remaining ties (exact copies, or same-time deliveries) are broken on
    ``tiebreak`` (default: every other column, in the frame's order) so the
    result does not depend on input order. One shuffle on the key; keys are
    near-unique, so no group is hot.
    """
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in (key, order)]
    tiebreak = [c for c in tiebreak if c in df.columns]
    w = Window.partitionBy(key).orderBy(
        F.col(order).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in tiebreak])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def review_facts(raw: DataFrame) -> DataFrame:
    """Latest delivery per review without its text: review_id, user_id,
    business_id, stars, date (parsed), useful, funny, cool. The text column
    is never read, so rollups over large feeds move only the narrow
    columns; the values equal those of ``clean_review_rows``."""
    latest = latest_per_key(raw.select(*REVIEW_FACTS), tiebreak=REVIEW_TIEBREAK)
    return latest.select("review_id", "user_id", "business_id", "stars",
                         parse_day(F.col("date")).alias("date"), "useful", "funny", "cool")


def restaurant_reviews(spark: SparkSession, data_dir: str,
                       city: str = DEFAULT_CITY) -> DataFrame:
    """Raw reviews of the extracted restaurants (semi-join on business_id;
    AQE broadcasts the id side when its measured size allows)."""
    ids = extract_restaurants(spark, data_dir, city).select("business_id")
    return read_table(spark, data_dir, "reviews").select(*REVIEW_COLUMNS).join(
        ids, "business_id", "left_semi")


def clean_review_rows(raw: DataFrame) -> DataFrame:
    """De-duplicate by review_id and derive date, cleaned text, word count."""
    latest = latest_per_key(raw.select(*REVIEW_COLUMNS), tiebreak=REVIEW_TIEBREAK)
    text = squish(F.make_valid_utf8(F.col("text")))
    return latest.select(
        "review_id", "user_id", "business_id", "stars",
        parse_day(F.col("date")).alias("date"),
        text.alias("text_clean"),
        word_count(text).alias("word_count"),
        "useful", "funny", "cool",
    )


def clean_reviews(spark: SparkSession, data_dir: str,
                  city: str = DEFAULT_CITY) -> DataFrame:
    """Cleaned, de-duplicated reviews of one city's restaurants with IQR
    outlier flags for stars and votes. Key review_id."""
    raw = restaurant_reviews(spark, data_dir, city)
    # The quartiles are taken over the text-free de-duplication (same
    # values), so the text is read once, by the flagging pass.
    return iqr_flags(clean_review_rows(raw), VOTE_COLUMNS, quartiles_from=review_facts(raw))


def invalid_text_count(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> int:
    """Number of de-duplicated review texts that needed UTF-8 repair."""
    latest = latest_per_key(restaurant_reviews(spark, data_dir, city), tiebreak=REVIEW_TIEBREAK)
    return latest.filter(F.col("text").isNotNull() & ~F.is_valid_utf8("text")).count()


def rejection_reason() -> Column:
    """The first check that a raw review row fails (null when accepted):
    bad_date, bad_stars, no_user."""
    stars = F.col("stars")
    return (F.when(parse_timestamp("date").isNull(), "bad_date")
            .when(stars.isNull() | (stars < 1) | (stars > 5), "bad_stars")
            .when(F.col("user_id").isNull(), "no_user"))


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw review row with its ``rejection_reason`` as ``reason``."""
    r = read_table(spark, data_dir, "reviews")
    return r.select("review_id", "business_id", "landed_at", rejection_reason().alias("reason"))


def reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer table, or an empty one with the same schema when absent."""
    if has_table(spark, data_dir, "reviewers"):
        return read_table(spark, data_dir, "reviewers")
    return spark.createDataFrame([], REVIEWER_SCHEMA)


def reviewer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row saying whether the reviewer table was available."""
    present = has_table(spark, data_dir, "reviewers")
    return spark.createDataFrame(
        [("reviewers", present, None if present else "reviewer table absent; defaults used")],
        "source string, available boolean, note string")


def friends_count(friends) -> F.Column:
    """Pieces of the comma-separated friend list; blank -> 0; null -> null.
    The text ``None`` counts as one piece, as the source pipeline does."""
    return (F.when(friends.isNull(), F.lit(None))
            .when(F.trim(friends) == "", F.lit(0))
            .otherwise(F.size(F.split(friends, ","))).cast("double"))


def with_reviewers(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """``reviews`` with fans and friend counts, missing flags and zero defaults.

    Rows without a user_id cannot match, so they skip the join: a null key
    would otherwise send all of them to one shuffle partition.
    """
    u = users.select("user_id", F.col("fans").cast("double").alias("user_fans"),
                     friends_count(F.col("friends")).alias("friends_count"))
    keyed = reviews.filter(F.col("user_id").isNotNull()).join(u, "user_id", "left")
    unkeyed = reviews.filter(F.col("user_id").isNull()).withColumns({
        "user_fans": F.lit(None).cast("double"),
        "friends_count": F.lit(None).cast("double")})
    both = keyed.unionByName(unkeyed)
    return both.select(
        *reviews.columns,
        F.coalesce("user_fans", F.lit(0.0)).alias("user_fans"),
        F.coalesce("friends_count", F.lit(0.0)).alias("friends_count"),
        F.col("user_fans").isNull().cast("int").alias("miss_user_fans"),
        F.col("friends_count").isNull().cast("int").alias("miss_friends_count"),
    )


def enrich_review_users(spark: SparkSession, data_dir: str,
                        city: str = DEFAULT_CITY) -> DataFrame:
    """Cleaned reviews with reviewer fans and friend counts. Key review_id."""
    base = review_facts(restaurant_reviews(spark, data_dir, city)).select("review_id", "user_id")
    return with_reviewers(base, reviewers(spark, data_dir))


def reviewer_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: distinct listed friends, how many are known reviewers,
    and fans.

    The friend lists are exploded to (user, friend) pairs and semi-joined
    with the reviewer ids: a shuffle on the friend id, which spreads a very
    long list of one reviewer over all partitions.
    """
    users = reviewers(spark, data_dir)
    items = F.array_distinct(F.filter(list_items(F.col("friends")), lambda p: p != "None"))
    lists = users.select("user_id", "fans",
                         F.coalesce(items, F.array().cast("array<string>")).alias("_f"))
    pairs = lists.select("user_id", F.explode("_f").alias("friend"))
    known = (pairs.join(users.select(F.col("user_id").alias("friend")), "friend", "left_semi")
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_known")))
    return lists.join(known, "user_id", "left").select(
        "user_id",
        F.size("_f").cast("int").alias("n_friends"),
        F.coalesce("n_known", F.lit(0)).cast("int").alias("n_known"),
        F.col("fans").cast("bigint").alias("fans"),
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys in the raw feeds: review ids, venue-days of check-ins,
    venue-weeks of search interest."""
    reviews = read_table(spark, data_dir, "reviews")
    checkins = explode_checkin_lists(read_table(spark, data_dir, "checkin_docs"))
    search = read_table(spark, data_dir, "search_weekly")
    return (key_audit(reviews, ["review_id"], "reviews")
            .unionByName(key_audit(checkins, ["business_id", "checkin_date"], "checkins"))
            .unionByName(key_audit(search, ["business_id", "date"], "search_weekly")))


def restated_days(spark: SparkSession, data_dir: str, cutoff: str = "2021-07-01 00:00:00") -> DataFrame:
    """Venue-days whose number of reviews or mean rating differs between the
    rows that landed before ``cutoff`` (UTC) and all rows, each review counted
    once with its latest delivery. Key (business_id, day)."""
    raw = read_table(spark, data_dir, "reviews").select("review_id", "business_id", "stars", "date", "landed_at")
    row = F.struct("landed_at", "business_id", "date", "stars")
    early = F.col("landed_at") < F.lit(cutoff + "+00:00").cast("timestamp")
    # One aggregate finds the latest delivery in both versions.
    latest = raw.groupBy("review_id").agg(F.max(F.when(early, row)).alias("before"), F.max(row).alias("after"))
    version = F.explode(F.array(*[F.struct(F.lit(v).alias("version"), F.col(v).alias("row")) for v in ("before", "after")]))
    rows = latest.select(version.alias("v")).where("v.row is not null").select("v.version", "v.row.*")
    day = F.try_to_date(F.substring(F.trim("date"), 1, 10), "yyyy-MM-dd")
    counted = rows.withColumn("day", day).where("day is not null").groupBy("business_id", "day").agg(*[
        a for v in ("before", "after") for a in (
            F.count_if(F.col("version") == v).alias(f"n_{v}"),
            F.avg(F.when(F.col("version") == v, F.col("stars"))).alias(f"stars_{v}"))])
    same = (F.col("n_before") == F.col("n_after")) & F.coalesce(
        F.abs(F.col("stars_before") - F.col("stars_after")) < 1e-9, F.col("stars_before").isNull() & F.col("stars_after").isNull())
    change = F.when(F.col("n_before") == 0, "new").when(F.col("n_after") == 0, "removed").otherwise("changed")
    return counted.where(~same).select("business_id", "day", "n_before", "n_after", "stars_before", "stars_after",
                                       change.alias("change"))


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review table after merging every delivery by review_id, latest
    landed_at winning. Batch form of the streaming merge in
    ``venuecast.streaming.feeds.merge_review_feed``; both give the same table."""
    return latest_per_key(read_table(spark, data_dir, "reviews").select(*REVIEW_COLUMNS),
                          tiebreak=REVIEW_TIEBREAK)


# Reference SQL (DuckDB) for the review jobs.

CLEAN_REVIEW_ROWS_SQL = """
WITH r AS (
  SELECT * FROM reviews WHERE business_id IN (SELECT business_id FROM ({extract}))),
l AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY landed_at DESC NULLS LAST,
      user_id DESC NULLS LAST, business_id DESC NULLS LAST, stars DESC NULLS LAST,
      date DESC NULLS LAST, useful DESC NULLS LAST, funny DESC NULLS LAST,
      cool DESC NULLS LAST, text DESC NULLS LAST) AS rn FROM r)
SELECT review_id, user_id, business_id, stars,
       CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) AS date,
       trim(regexp_replace(text, '\\s+', ' ', 'g')) AS text_clean,
       CAST(COALESCE(len(regexp_extract_all(trim(regexp_replace(text, '\\s+', ' ', 'g')), '\\S+')), 0) AS INTEGER) AS word_count,
       useful, funny, cool
FROM l WHERE rn = 1
"""


RESTATED_DAYS_SQL = """
WITH r AS (SELECT *, landed_at < TIMESTAMP '2021-07-01 00:00:00' AS early FROM reviews),
latest AS (
  SELECT v, business_id, try_strptime(trim(date)[:10], '%Y-%m-%d')::DATE AS day, stars FROM (
    SELECT *, row_number() OVER (PARTITION BY v, review_id ORDER BY landed_at DESC, business_id DESC NULLS LAST,
                                 date DESC NULLS LAST, stars DESC NULLS LAST) AS k
    FROM (SELECT 'after' AS v, * FROM r UNION ALL SELECT 'before', * FROM r WHERE early)) WHERE k = 1),
d AS (SELECT business_id, day, count(*) FILTER (v = 'before') AS n_before, count(*) FILTER (v = 'after') AS n_after,
             avg(stars) FILTER (v = 'before') AS stars_before, avg(stars) FILTER (v = 'after') AS stars_after
      FROM latest WHERE day IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN n_before = 0 THEN 'new' WHEN n_after = 0 THEN 'removed' ELSE 'changed' END AS change FROM d
WHERE n_before <> n_after OR (stars_before IS NULL) <> (stars_after IS NULL) OR abs(stars_before - stars_after) >= 1e-9
"""


def _iqr_sql(col: str) -> str:
    return (f"CASE WHEN c.{col} IS NULL THEN NULL WHEN c.{col} < q.{col}[1] - 1.5 * (q.{col}[2] - q.{col}[1]) "
            f"OR c.{col} > q.{col}[2] + 1.5 * (q.{col}[2] - q.{col}[1]) THEN 1 ELSE 0 END AS outlier_{col}")


def _clean_reviews_sql(extract_sql: str) -> str:
    rows = CLEAN_REVIEW_ROWS_SQL.format(extract=extract_sql)
    qs = ", ".join(f"quantile_cont({c}, [0.25, 0.75]) AS {c}" for c in VOTE_COLUMNS)
    return f"""
WITH c AS ({rows}), q AS (SELECT {qs} FROM c)
SELECT c.*, {', '.join(_iqr_sql(v) for v in VOTE_COLUMNS)} FROM c, q
"""


VALIDATE_REVIEWS_SQL = """
SELECT review_id, business_id, landed_at,
  CASE WHEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_date'
       WHEN stars IS NULL OR stars < 1 OR stars > 5 THEN 'bad_stars'
       WHEN user_id IS NULL THEN 'no_user' END AS reason
FROM reviews
"""

REVIEWER_FRIEND_COUNTS_SQL = """
WITH f AS (
  SELECT user_id, fans,
    list_distinct(list_filter(list_transform(string_split(friends, ','), lambda x: trim(x)),
                              lambda x: x <> '' AND x <> 'None')) AS fl
  FROM reviewers),
p AS (SELECT user_id, unnest(fl) AS friend FROM f),
k AS (SELECT user_id, COUNT(*) AS n_known FROM p
      WHERE friend IN (SELECT user_id FROM reviewers) GROUP BY user_id)
SELECT f.user_id, CAST(COALESCE(len(fl), 0) AS INTEGER) AS n_friends,
       CAST(COALESCE(n_known, 0) AS INTEGER) AS n_known, CAST(fans AS BIGINT) AS fans
FROM f LEFT JOIN k USING (user_id)
"""

UPSERT_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, stars, date, text, useful, funny, cool, landed_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY landed_at DESC NULLS LAST,
      user_id DESC NULLS LAST, business_id DESC NULLS LAST, stars DESC NULLS LAST,
      date DESC NULLS LAST, useful DESC NULLS LAST, funny DESC NULLS LAST,
      cool DESC NULLS LAST, text DESC NULLS LAST) AS rn FROM reviews)
WHERE rn = 1
"""

CLEAN_REVIEWS_SQL = _clean_reviews_sql(EXTRACT_RESTAURANTS_SQL)

ENRICH_REVIEW_USERS_SQL = f"""
WITH c AS ({CLEAN_REVIEW_ROWS_SQL.format(extract=EXTRACT_RESTAURANTS_SQL)}),
j AS (
  SELECT c.review_id, c.user_id, CAST(u.fans AS DOUBLE) AS user_fans,
    CAST(CASE WHEN u.friends IS NULL THEN NULL WHEN trim(u.friends) = '' THEN 0
              ELSE len(string_split(u.friends, ',')) END AS DOUBLE) AS friends_count
  FROM c LEFT JOIN reviewers u ON c.user_id = u.user_id)
SELECT review_id, user_id, COALESCE(user_fans, 0.0) AS user_fans,
       COALESCE(friends_count, 0.0) AS friends_count,
       CAST(user_fans IS NULL AS INTEGER) AS miss_user_fans,
       CAST(friends_count IS NULL AS INTEGER) AS miss_friends_count
FROM j
"""

_CHECKIN_ROWS_SQL = """
  SELECT business_id, ts AS checkin_ts, CAST(ts AS DATE) AS checkin_date FROM (
    SELECT business_id, try_strptime(trim(p), '%Y-%m-%d %H:%M:%S') AS ts
    FROM (SELECT business_id, unnest(string_split(date, ',')) AS p FROM checkin_docs)
    WHERE trim(p) <> '')
  WHERE ts IS NOT NULL
"""


def _audit_sql(source: str, table: str, keys: str) -> str:
    return (f"SELECT '{source}' AS source, CAST(COALESCE(SUM(c), 0) AS BIGINT) AS n_rows, "
            f"CAST(COUNT(*) AS BIGINT) AS n_keys, CAST(COUNT(*) FILTER (WHERE c > 1) AS BIGINT) AS n_dup_keys, "
            f"CAST(COALESCE(SUM(c), 0) - COUNT(*) AS BIGINT) AS n_extra_rows "
            f"FROM (SELECT {keys}, COUNT(*) AS c FROM {table} GROUP BY ALL)")


DUPLICATE_KEY_AUDIT_SQL = " UNION ALL ".join([
    _audit_sql("reviews", "reviews", "review_id"),
    _audit_sql("checkins", f"({_CHECKIN_ROWS_SQL})", "business_id, checkin_date"),
    _audit_sql("search_weekly", "search_weekly", "business_id, date"),
])
