"""Daily weather context: parsing, missing flags, lags with boundary fill,
calendar labels, and chained-equation imputation.

The context table has one row per calendar day of one station, so it is
bounded by the calendar span (thousands of rows) whatever the size of the
review feed; its per-series window runs in one task by design and the table
is small enough for the panel join to broadcast after AQE measures it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuecast.functions.dates import is_weekend, quarter_label
from venuecast.functions.text import try_double
from venuecast.operators.impute import impute_pmm
from venuecast.operators.profile import null_profile
from venuecast.plans.reviews import CLEAN_REVIEW_ROWS_SQL, restaurant_reviews, review_facts
from venuecast.plans.venues import DEFAULT_CITY, EXTRACT_RESTAURANTS_SQL
from venuecast.sources.tables import read_table

DEFAULT_STATION = "ZZW00041207"
WEATHER_COLUMNS = ["PRCP", "SNOW", "SNWD", "TMAX", "TMIN"]
# Lagged columns and how many rows back.
LAGS = [("PRCP", 1), ("TMAX", 1), ("TMAX", 2), ("TMAX", 3), ("TMIN", 1), ("TAVG", 1)]
CONTEXT_COLUMNS = [
    "date", "PRCP", "SNOW", "SNWD", "TMAX", "TMIN", "TAVG",
    "miss_TMAX", "miss_TMIN", "miss_PRCP", "miss_TAVG",
    "PRCP_lag1", "TMAX_lag1", "TMAX_lag2", "TMAX_lag3", "TMIN_lag1", "TAVG_lag1",
    "Weekend", "Quarter",
]


def review_date_range(reviews: DataFrame):
    """(min, max) review date: one small aggregate, used as scan bounds."""
    row = reviews.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return row["lo"], row["hi"]


def parse_weather(obs: DataFrame, station: str, lo, hi) -> DataFrame:
    """One row per observation date of ``station`` in [lo, hi] with numeric
    values, TAVG and missing flags."""
    rows = (obs.filter(F.col("station") == station)
            .select(F.try_to_date(F.trim("obs_date"), "yyyy-MM-dd").alias("date"),
                    *[try_double(F.col(c.lower())).alias(c) for c in WEATHER_COLUMNS])
            .filter(F.col("date").between(F.lit(lo), F.lit(hi)))
            .dropDuplicates(["date"]))
    return rows.withColumn("TAVG", (F.col("TMAX") + F.col("TMIN")) / 2).withColumns({
        "miss_TMAX": F.col("TMAX").isNull().cast("int"),
        "miss_TMIN": F.col("TMIN").isNull().cast("int"),
        "miss_PRCP": F.col("PRCP").isNull().cast("int"),
        "miss_TAVG": F.col("TAVG").isNull().cast("int"),
    })


def add_weather_lags(days: DataFrame) -> DataFrame:
    """Lags over present rows ordered by date; where no earlier row exists,
    lag 1 takes the row's own value, lag 2 the filled lag 1, lag 3 the
    filled lag 2."""
    w = Window.partitionBy(F.lit(1)).orderBy("date")
    out = days.withColumn("_rn", F.row_number().over(w))
    for col, k in LAGS:
        name = f"{col}_lag{k}"
        prev = F.col(col) if k == 1 else F.col(f"{col}_lag{k - 1}")
        out = out.withColumn(name, F.when(F.col("_rn") <= k, prev)
                             .otherwise(F.lag(F.col(col), k).over(w)))
    return out.drop("_rn").withColumns({
        "Weekend": is_weekend("date"),
        "Quarter": quarter_label("date"),
    })


def weather_days(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION,
                 city: str = DEFAULT_CITY) -> DataFrame:
    reviews = review_facts(restaurant_reviews(spark, data_dir, city))
    lo, hi = review_date_range(reviews)
    return parse_weather(read_table(spark, data_dir, "weather_obs"), station, lo, hi)


def build_weather_context(spark: SparkSession, data_dir: str,
                          station: str = DEFAULT_STATION, city: str = DEFAULT_CITY) -> DataFrame:
    """Daily weather context over the review date range. Key date."""
    return add_weather_lags(weather_days(spark, data_dir, station, city)).select(*CONTEXT_COLUMNS)


def weather_missing_audit(spark: SparkSession, data_dir: str,
                          station: str = DEFAULT_STATION, city: str = DEFAULT_CITY) -> DataFrame:
    return null_profile(weather_days(spark, data_dir, station, city), WEATHER_COLUMNS + ["TAVG"])


def impute_weather(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION,
                   city: str = DEFAULT_CITY, sweeps: int = 20, seed: int = 123) -> DataFrame:
    """Weather values completed by chained equations with predictive mean
    matching; TAVG recomputed from the completed TMAX and TMIN; missing
    flags keep their values from before. Key date."""
    days = weather_days(spark, data_dir, station, city)
    filled = impute_pmm(days, "date", WEATHER_COLUMNS, sweeps=sweeps, seed=seed)
    return filled.withColumn("TAVG", (F.col("TMAX") + F.col("TMIN")) / 2).select(
        "date", *WEATHER_COLUMNS, "TAVG", "miss_TMAX", "miss_TMIN", "miss_PRCP", "miss_TAVG")


def _context_sql(extract_sql: str) -> str:
    reviews = CLEAN_REVIEW_ROWS_SQL.format(extract=extract_sql)
    num = ", ".join(f"TRY_CAST(trim({c.lower()}) AS DOUBLE) AS {c}" for c in WEATHER_COLUMNS)
    return f"""
WITH rg AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM ({reviews})),
w AS (
  SELECT DISTINCT CAST(try_strptime(trim(obs_date), '%Y-%m-%d') AS DATE) AS date, {num}
  FROM weather_obs WHERE station = '{DEFAULT_STATION}'),
d AS (SELECT w.*, (TMAX + TMIN) / 2 AS TAVG FROM w, rg WHERE date BETWEEN lo AND hi),
n AS (SELECT *, ROW_NUMBER() OVER (ORDER BY date) AS rn FROM d),
l AS (
  SELECT *,
    CASE WHEN rn <= 1 THEN PRCP ELSE LAG(PRCP, 1) OVER (ORDER BY date) END AS PRCP_lag1,
    CASE WHEN rn <= 1 THEN TMAX ELSE LAG(TMAX, 1) OVER (ORDER BY date) END AS TMAX_lag1,
    CASE WHEN rn <= 1 THEN TMIN ELSE LAG(TMIN, 1) OVER (ORDER BY date) END AS TMIN_lag1,
    CASE WHEN rn <= 1 THEN TAVG ELSE LAG(TAVG, 1) OVER (ORDER BY date) END AS TAVG_lag1,
    LAG(TMAX, 2) OVER (ORDER BY date) AS t2, LAG(TMAX, 3) OVER (ORDER BY date) AS t3
  FROM n),
l2 AS (SELECT *, CASE WHEN rn <= 2 THEN TMAX_lag1 ELSE t2 END AS TMAX_lag2 FROM l),
l3 AS (SELECT *, CASE WHEN rn <= 3 THEN TMAX_lag2 ELSE t3 END AS TMAX_lag3 FROM l2)
SELECT date, PRCP, SNOW, SNWD, TMAX, TMIN, TAVG,
  CAST(TMAX IS NULL AS INTEGER) AS miss_TMAX, CAST(TMIN IS NULL AS INTEGER) AS miss_TMIN,
  CAST(PRCP IS NULL AS INTEGER) AS miss_PRCP, CAST(TAVG IS NULL AS INTEGER) AS miss_TAVG,
  PRCP_lag1, TMAX_lag1, TMAX_lag2, TMAX_lag3, TMIN_lag1, TAVG_lag1,
  dayofweek(date) IN (0, 6) AS Weekend, 'Q' || CAST(quarter(date) AS VARCHAR) AS Quarter
FROM l3
"""


BUILD_WEATHER_CONTEXT_SQL = _context_sql(EXTRACT_RESTAURANTS_SQL)
