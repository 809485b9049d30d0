"""Venue-day feature table and jobs derived from it.

Plan shape: reviews and check-ins are each rolled up to (venue, day) with
partial aggregation before their shuffle; the two day-level tables are
joined on the same keys (co-partitioned, no extra exchange); one shuffle on
business_id then feeds every per-venue window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.functions.dates import week_start_sunday
from venuecast.operators.dynamics import entity_window, lag_filled, running_sum, trailing_mean_full
from venuecast.operators.quantiles import approx_quantiles
from venuecast.plans.checkins import clean_checkins_daily, clean_checkins_daily_sql
from venuecast.plans.reviews import CLEAN_REVIEW_ROWS_SQL, restaurant_reviews, review_facts
from venuecast.plans.venues import DEFAULT_CITY, EXTRACT_RESTAURANTS_SQL

ROLL_ROWS = 7


def review_days(reviews: DataFrame) -> DataFrame:
    """Cleaned reviews rolled up to (business_id, date)."""
    return (reviews.filter(F.col("date").isNotNull())
            .groupBy("business_id", "date")
            .agg(F.count(F.lit(1)).alias("daily_review_count"),
                 F.avg("stars").alias("daily_avg_stars"),
                 F.sum(F.coalesce("useful", F.lit(0))).cast("bigint").alias("daily_useful"),
                 F.sum(F.coalesce("funny", F.lit(0))).cast("bigint").alias("daily_funny"),
                 F.sum(F.coalesce("cool", F.lit(0))).cast("bigint").alias("daily_cool")))


def checkin_days(checkins: DataFrame) -> DataFrame:
    return (checkins.groupBy("business_id", F.col("checkin_date").alias("date"))
            .agg(F.sum("checkins").cast("bigint").alias("daily_checkins")))


def merge_feeds(reviews_daily: DataFrame, checkins_daily: DataFrame) -> DataFrame:
    """Full outer join of the two day-level feeds; missing counts become 0,
    the mean rating stays null."""
    j = reviews_daily.join(checkins_daily, ["business_id", "date"], "full_outer")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "business_id", "date",
        F.coalesce("daily_review_count", zero).alias("daily_review_count"),
        "daily_avg_stars",
        F.coalesce("daily_useful", zero).alias("daily_useful"),
        F.coalesce("daily_funny", zero).alias("daily_funny"),
        F.coalesce("daily_cool", zero).alias("daily_cool"),
        F.coalesce("daily_checkins", zero).alias("daily_checkins"),
    )


def add_dynamics(days: DataFrame, entity: str = "business_id", order: str = "date") -> DataFrame:
    """Lags, 7-row trailing check-in mean and running totals per venue, over
    observed rows (not calendar days); cold-start values are 0."""
    w = entity_window(entity, order)
    return days.withColumns({
        "lag_checkins_1d": lag_filled("daily_checkins", w),
        "lag_reviews_1d": lag_filled("daily_review_count", w),
        "roll_checkins_7d": trailing_mean_full("daily_checkins", w, ROLL_ROWS),
        "cum_reviews": running_sum("daily_review_count", w).cast("bigint"),
        "cum_checkins": running_sum("daily_checkins", w).cast("bigint"),
    })


def require_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Fail the job if any key column holds a null (checked lazily, in the
    same pass that produces the rows)."""
    return df.withColumns({
        k: F.coalesce(F.col(k), F.raise_error(F.lit(f"null in key column {k}")).cast(df.schema[k].dataType))
        for k in keys})


def build_daily_features(spark: SparkSession, data_dir: str,
                         city: str = DEFAULT_CITY) -> DataFrame:
    """Venue-day features. Key (business_id, date)."""
    return daily_features(restaurant_reviews(spark, data_dir, city), clean_checkins_daily(spark, data_dir, city))


def daily_features(raw: DataFrame, checkins: DataFrame) -> DataFrame:
    """Venue-day features from raw review deliveries and daily check-ins."""
    days = merge_feeds(review_days(review_facts(raw)), checkin_days(checkins))
    return require_keys(add_dynamics(days), ["business_id", "date"])


def relative_target(spark: SparkSession, data_dir: str,
                    city: str = DEFAULT_CITY) -> DataFrame:
    """1 when a venue-day's mean rating is at least the venue's own mean of
    daily means, 0 below, null without a rating. Key (business_id, date)."""
    d = build_daily_features(spark, data_dir, city)
    return with_relative_target(d).select(
        "business_id", "date", "daily_avg_stars", "venue_mean", "y_target")


def with_relative_target(d: DataFrame, col: str = "daily_avg_stars") -> DataFrame:
    from pyspark.sql import Window
    mean = F.avg(col).over(Window.partitionBy("business_id"))
    d = d.withColumn("venue_mean", mean)
    y = F.when(F.col(col).isNull(), F.lit(None)).when(F.col(col) >= F.col("venue_mean"), 1).otherwise(0)
    return d.withColumn("y_target", y.cast("int"))


def weekly_review_rollup(spark: SparkSession, data_dir: str,
                         city: str = DEFAULT_CITY) -> DataFrame:
    """Venue-week totals (weeks start on Sunday). Key (business_id, week)."""
    d = build_daily_features(spark, data_dir, city)
    return (d.groupBy("business_id", week_start_sunday("date").alias("week"))
            .agg(F.sum("daily_review_count").cast("bigint").alias("n_reviews"),
                 F.sum("daily_checkins").cast("bigint").alias("n_checkins"),
                 F.avg("daily_avg_stars").alias("mean_stars"),
                 F.count(F.lit(1)).alias("n_days")))


def approx_daily_quantiles(spark: SparkSession, data_dir: str,
                           city: str = DEFAULT_CITY) -> DataFrame:
    """Approximate median and 90th percentile of daily review counts per
    venue, with rank error at most 1/1000 of the venue's days. The summary
    per venue has bounded size, so a venue with a very long history does
    not need its days gathered in one buffer."""
    d = build_daily_features(spark, data_dir, city)
    q = approx_quantiles(d, ["business_id"], "daily_review_count", [0.5, 0.9],
                         ["p50", "p90"], accuracy=1000)
    return q.select("business_id", F.col("_n").alias("n_days"), "p50", "p90")


def _daily_features_sql(extract_sql: str) -> str:
    reviews = CLEAN_REVIEW_ROWS_SQL.format(extract=extract_sql)
    checkins = clean_checkins_daily_sql(extract_sql)
    return f"""
WITH r AS (
  SELECT business_id, date, COUNT(*) AS daily_review_count, AVG(stars) AS daily_avg_stars,
         CAST(SUM(COALESCE(useful, 0)) AS BIGINT) AS daily_useful,
         CAST(SUM(COALESCE(funny, 0)) AS BIGINT) AS daily_funny,
         CAST(SUM(COALESCE(cool, 0)) AS BIGINT) AS daily_cool
  FROM ({reviews}) WHERE date IS NOT NULL GROUP BY business_id, date),
c AS (SELECT business_id, checkin_date AS date, CAST(SUM(checkins) AS BIGINT) AS daily_checkins
      FROM ({checkins}) GROUP BY ALL),
m AS (
  SELECT COALESCE(r.business_id, c.business_id) AS business_id, COALESCE(r.date, c.date) AS date,
         CAST(COALESCE(daily_review_count, 0) AS BIGINT) AS daily_review_count, daily_avg_stars,
         COALESCE(daily_useful, 0) AS daily_useful, COALESCE(daily_funny, 0) AS daily_funny,
         COALESCE(daily_cool, 0) AS daily_cool, COALESCE(daily_checkins, 0) AS daily_checkins
  FROM r FULL OUTER JOIN c ON r.business_id = c.business_id AND r.date = c.date)
SELECT *,
  CAST(COALESCE(LAG(daily_checkins) OVER w, 0) AS DOUBLE) AS lag_checkins_1d,
  CAST(COALESCE(LAG(daily_review_count) OVER w, 0) AS DOUBLE) AS lag_reviews_1d,
  CASE WHEN COUNT(daily_checkins) OVER (w ROWS BETWEEN {ROLL_ROWS} PRECEDING AND 1 PRECEDING) = {ROLL_ROWS}
       THEN AVG(daily_checkins) OVER (w ROWS BETWEEN {ROLL_ROWS} PRECEDING AND 1 PRECEDING)
       ELSE 0 END::DOUBLE AS roll_checkins_7d,
  CAST(SUM(daily_review_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_reviews,
  CAST(SUM(daily_checkins) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_checkins
FROM m WINDOW w AS (PARTITION BY business_id ORDER BY date)
"""


BUILD_DAILY_FEATURES_SQL = _daily_features_sql(EXTRACT_RESTAURANTS_SQL)

RELATIVE_TARGET_SQL = f"""
WITH d AS ({BUILD_DAILY_FEATURES_SQL}),
m AS (SELECT *, AVG(daily_avg_stars) OVER (PARTITION BY business_id) AS venue_mean FROM d)
SELECT business_id, date, daily_avg_stars, venue_mean,
       CAST(CASE WHEN daily_avg_stars IS NULL THEN NULL
                 WHEN daily_avg_stars >= venue_mean THEN 1 ELSE 0 END AS INTEGER) AS y_target
FROM m
"""

WEEKLY_REVIEW_ROLLUP_SQL = f"""
SELECT business_id, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week,
       CAST(SUM(daily_review_count) AS BIGINT) AS n_reviews,
       CAST(SUM(daily_checkins) AS BIGINT) AS n_checkins,
       AVG(daily_avg_stars) AS mean_stars, COUNT(*) AS n_days
FROM ({BUILD_DAILY_FEATURES_SQL}) GROUP BY ALL
"""
