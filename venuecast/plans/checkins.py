"""Check-in jobs: list explosion, venue-day presence table and true counts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.operators.quantiles import iqr_flags
from venuecast.operators.selection import sample_groups
from venuecast.plans.venues import DEFAULT_CITY, extract_restaurants
from venuecast.sources.lists import explode_checkin_lists
from venuecast.sources.tables import read_table

# Check-ins dated before this year are implausible.
MIN_PLAUSIBLE_YEAR = 2000


def explode_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed check-in of every venue (repeats kept)."""
    return explode_checkin_lists(read_table(spark, data_dir, "checkin_docs"))


def plausible_checkins(rows: DataFrame, end_date: datetime.date | None = None) -> DataFrame:
    """Drop check-ins before MIN_PLAUSIBLE_YEAR or after ``end_date``.

    Without ``end_date`` the bound is the latest check-in date of ``rows``
    itself, which no row can exceed, so only the year check applies.
    """
    keep = F.year("checkin_date") >= MIN_PLAUSIBLE_YEAR
    if end_date is not None:
        keep = keep & (F.col("checkin_date") <= F.lit(end_date))
    return rows.filter(keep)


def implausible_year_count(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> int:
    rows = restaurant_checkins(spark, data_dir, city)
    return rows.filter(F.year("checkin_date") < MIN_PLAUSIBLE_YEAR).count()


def restaurant_checkins(spark: SparkSession, data_dir: str,
                        city: str = DEFAULT_CITY) -> DataFrame:
    ids = extract_restaurants(spark, data_dir, city).select("business_id")
    docs = read_table(spark, data_dir, "checkin_docs").join(ids, "business_id", "left_semi")
    return explode_checkin_lists(docs)


def checkin_presence(rows: DataFrame) -> DataFrame:
    """One row per (business_id, checkin_date) with ``checkins`` = 1.

    Presence, not count: repeated check-ins of a venue on one day are one
    active day. The burst flag uses the upper 1.5 IQR fence over active days.
    """
    days = rows.groupBy("business_id", "checkin_date").agg(F.lit(1).alias("checkins"))
    return iqr_flags(days, ["checkins"], side="upper", positive_only=True)


def clean_checkins_daily(spark: SparkSession, data_dir: str,
                         city: str = DEFAULT_CITY) -> DataFrame:
    """Venue-day check-in presence of one city's restaurants.
    Key (business_id, checkin_date)."""
    rows = plausible_checkins(restaurant_checkins(spark, data_dir, city))
    return checkin_presence(rows).select(
        "business_id", "checkin_date", F.col("checkins").cast("int"), "outlier_checkins")


def venue_history_sample(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY,
                         n_venues: int = 6, seed: int = 123) -> DataFrame:
    """All daily check-in rows of a few venues drawn at random, to check the
    daily table by eye. Key (business_id, checkin_date)."""
    days = clean_checkins_daily(spark, data_dir, city)
    return sample_groups(days, "business_id", n_venues, seed).select("business_id", "checkin_date", "checkins")


def true_daily_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins counted per venue and day (repeats counted), with an
    upper-side burst flag. Key (business_id, checkin_date)."""
    counts = (explode_checkins(spark, data_dir)
              .groupBy("business_id", "checkin_date")
              .agg(F.count(F.lit(1)).alias("n_checkins")))
    flagged = iqr_flags(counts, ["n_checkins"], side="upper", positive_only=True)
    return flagged.select("business_id", "checkin_date", "n_checkins",
                          F.coalesce(F.col("outlier_n_checkins"), F.lit(0)).alias("burst"))


CHECKIN_ROWS_SQL = """
  SELECT business_id, ts AS checkin_ts, CAST(ts AS DATE) AS checkin_date FROM (
    SELECT business_id, try_strptime(trim(p), '%Y-%m-%d %H:%M:%S') AS ts
    FROM (SELECT business_id, unnest(string_split(date, ',')) AS p FROM checkin_docs)
    WHERE trim(p) <> '')
  WHERE ts IS NOT NULL
"""

EXPLODE_CHECKINS_SQL = CHECKIN_ROWS_SQL

TRUE_DAILY_CHECKINS_SQL = f"""
WITH d AS (SELECT business_id, checkin_date, COUNT(*) AS n_checkins
           FROM ({CHECKIN_ROWS_SQL}) GROUP BY ALL),
q AS (SELECT quantile_cont(n_checkins, [0.25, 0.75]) AS q FROM d WHERE n_checkins > 0)
SELECT business_id, checkin_date, n_checkins,
       CASE WHEN n_checkins > q[2] + 1.5 * (q[2] - q[1]) THEN 1 ELSE 0 END AS burst
FROM d, q
"""


def clean_checkins_daily_sql(extract_sql: str) -> str:
    return f"""
WITH d AS (
  SELECT DISTINCT business_id, checkin_date FROM ({CHECKIN_ROWS_SQL})
  WHERE business_id IN (SELECT business_id FROM ({extract_sql}))
    AND year(checkin_date) >= {MIN_PLAUSIBLE_YEAR})
SELECT business_id, checkin_date, 1 AS checkins, 0 AS outlier_checkins FROM d
"""


def _extract_sql() -> str:
    from venuecast.plans.venues import EXTRACT_RESTAURANTS_SQL
    return EXTRACT_RESTAURANTS_SQL


CLEAN_CHECKINS_DAILY_SQL = clean_checkins_daily_sql(_extract_sql())
