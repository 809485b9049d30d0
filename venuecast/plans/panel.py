"""Venue-day panel and the jobs that read it: outlier flags, modelling
table, activity runs and inactivity classes, profiles, overview,
descriptive statistics, correlations, box statistics, splits and samples.

Joins: the day-level feature table is joined to the daily context on date
and to the cleaned venue attributes on business_id. Both dimension sides
are bounded (one row per calendar day; one row per venue), so AQE turns
them into broadcast joins once it has measured them, and the large side is
not shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuecast.functions.dates import weekday_name
from venuecast.functions.text import any_substring
from venuecast.operators.dynamics import entity_window, run_lengths, running_sum, trailing_mean_partial
from venuecast.operators.metrics import auc
from venuecast.operators.quantiles import iqr_flags, quantiles
from venuecast.operators.sample import capped_sample, stratified_split_flags
from venuecast.operators.selection import percentiles
from venuecast.plans.checkins import TRUE_DAILY_CHECKINS_SQL, true_daily_checkins
from venuecast.plans.daily import BUILD_DAILY_FEATURES_SQL, build_daily_features
from venuecast.plans.venues import CLEAN_VENUE_ATTRIBUTES_SQL, DEFAULT_CITY, clean_venue_attributes
from venuecast.plans.weather import BUILD_WEATHER_CONTEXT_SQL, build_weather_context
from venuecast.sources.tables import materialize, scratch_path

PANEL_START = "2012-01-01"

# Category texts (lower case, substring match) that mark a venue as
# non-dining; such venues leave the panel.
NON_DINING = [
    "beauty & spas", "day spas", "massage", "fitness & instruction", "yoga", "gyms",
    "shopping", "gift shops", "fashion", "health & medical", "arts & entertainment",
    "cinema", "museums", "financial services", "tax services", "travel services",
    "real estate",
]

# Category groups: indicator name -> category texts (substring match).
CATEGORY_GROUPS = {
    "cat_ethnic": ["mexican", "szechuan", "cantonese", "ethiopian", "syrian", "peruvian",
                   "pakistani", "thai", "japanese", "korean", "vietnamese", "indian",
                   "turkish", "persian", "african", "lebanese", "brazilian", "colombian",
                   "malaysian", "filipino"],
    "cat_american_european": ["american", "british", "german", "polish", "irish", "brasserie",
                              "bistro", "soul food", "tuscan", "basque"],
    "cat_fast_food": ["fast food", "wraps", "donuts", "bagels", "waffles", "pancakes",
                      "cheesesteaks", "cafeteria"],
    "cat_cafe_breakfast": ["cafe", "coffee", "tea rooms", "breakfast", "brunch", "creperies"],
    "cat_dessert": ["desserts", "gelato", "shaved ice", "cupcakes", "macarons", "ice cream"],
    "cat_bar_nightlife": ["bars", "beer gardens", "brewpubs", "whiskey bars", "tiki bars",
                          "hookah bars", "wine tasting", "pubs"],
    "cat_seafood_specialty": ["seafood", "fish & chips", "poke"],
    "cat_dietary_specialty": ["halal", "kosher", "live/raw food", "organic", "health markets"],
}

PANEL_COLUMNS = [
    "business_id", "date", "daily_review_count", "daily_avg_stars", "daily_checkins",
    "cum_reviews", "TMAX", "PRCP", "stars", *CATEGORY_GROUPS, "wifi_binary",
    "alcohol_binary", "noise_high", "price_high", "weekday",
]

COVID_START, COVID_END = "2020-03-01", "2023-05-31"

ML_COLUMNS = [
    "business_id", "date", "y_target", "log_review_count", "daily_review_count",
    "daily_checkins", "lag_reviews_1d", "roll_checkins_7d", "cum_reviews", "cum_checkins",
    "alcohol_binary", "wifi_binary", "noise_high", "price_high", "TAVG_sq", "TMAX_lag1",
    "is_raining", "covid_period", "Weekend",
]
ML_PREDICTORS = [c for c in ML_COLUMNS if c not in ("business_id", "date", "y_target")]

DESCRIBED = ["daily_review_count", "daily_checkins", "lag_reviews_1d", "roll_checkins_7d",
             "cum_reviews", "cum_checkins", "TAVG_sq", "TMAX_lag1", "is_raining",
             "covid_period", "y_target"]
CORRELATED = ["log_review_count", "daily_review_count", "daily_checkins", "lag_reviews_1d",
              "roll_checkins_7d", "cum_reviews", "cum_checkins", "TAVG_sq", "TMAX_lag1",
              "is_raining", "covid_period"]

INACTIVITY_FLOOR = 30.0


def panel_rows(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """The full panel: every feature, context and attribute column."""
    daily = build_daily_features(spark, data_dir, city)
    context = build_weather_context(spark, data_dir, city=city)
    attrs = clean_venue_attributes(spark, data_dir, city).select(
        "business_id", "categories", "stars", "review_count", "wifi", "alcohol",
        "noise_level", "price_range")
    j = daily.join(context, "date", "left").join(attrs, "business_id", "left")
    c = F.lower(F.coalesce(F.col("categories"), F.lit("")))
    kept = j.filter(~any_substring(c, NON_DINING)).filter(F.col("date") >= F.lit(PANEL_START).cast("date"))
    flags = {name: any_substring(c, terms).cast("int") for name, terms in CATEGORY_GROUPS.items()}
    flags.update({
        "wifi_binary": F.coalesce(F.col("wifi").isin("free", "paid"), F.lit(False)).cast("int"),
        "alcohol_binary": F.coalesce(F.col("alcohol").isin("full_bar", "beer_and_wine"), F.lit(False)).cast("int"),
        "noise_high": F.coalesce(F.col("noise_level").isin("loud", "very_loud"), F.lit(False)).cast("int"),
        "price_high": F.coalesce(F.col("price_range") >= 3, F.lit(False)).cast("int"),
        "weekday": weekday_name("date"),
    })
    return kept.withColumns(flags)


def build_panel(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Venue-day panel. Key (business_id, date)."""
    return panel_rows(spark, data_dir, city).select(*PANEL_COLUMNS)


def non_dining_rows(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> int:
    """Feature rows removed as non-dining (before the date cutoff)."""
    daily = build_daily_features(spark, data_dir, city)
    attrs = clean_venue_attributes(spark, data_dir, city).select("business_id", "categories")
    c = F.lower(F.coalesce(F.col("categories"), F.lit("")))
    return daily.join(attrs, "business_id", "left").filter(any_substring(c, NON_DINING)).count()


def panel_checkin_counts(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """True daily check-in counts on the panel, with their mean over this and up
    to six earlier days with check-ins and their running total; 0 on panel days
    without a check-in. Key (business_id, date)."""
    along = entity_window("business_id", "date")
    series = true_daily_checkins(spark, data_dir).select("business_id", F.col("checkin_date").alias("date"), "n_checkins")
    counted = series.select("business_id", "date", F.col("n_checkins").alias("daily_checkins_count"),
                            trailing_mean_partial("n_checkins", along).alias("roll_checkins_7d_count"),
                            running_sum("n_checkins", along).alias("cum_checkins_count"))
    days = build_panel(spark, data_dir, city).select("business_id", "date")
    return days.join(counted, ["business_id", "date"], "left").fillna(0)


def panel_outlier_flags(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Two-sided 1.5 IQR flags of daily reviews and check-ins per panel row."""
    p = build_panel(spark, data_dir, city).select("business_id", "date", "daily_review_count",
                                                   "daily_checkins").cache()
    f = iqr_flags(p, ["daily_review_count", "daily_checkins"])
    return f.select("business_id", "date", "outlier_daily_review_count", "outlier_daily_checkins")


def ml_predictors() -> list[Column]:
    """The model's predictors (``ML_PREDICTORS``) from columns of the full panel."""
    prcp = F.col("PRCP")
    return [
        F.log1p(F.col("review_count").cast("double")).alias("log_review_count"),
        F.col("daily_review_count").cast("double"), F.col("daily_checkins").cast("double"),
        F.coalesce("lag_reviews_1d", F.lit(0.0)).alias("lag_reviews_1d"),
        F.coalesce("roll_checkins_7d", F.lit(0.0)).alias("roll_checkins_7d"),
        F.col("cum_reviews").cast("double"), F.col("cum_checkins").cast("double"),
        F.col("alcohol_binary"), F.col("wifi_binary"), F.col("noise_high"), F.col("price_high"),
        (F.col("TAVG") * F.col("TAVG")).alias("TAVG_sq"), F.col("TMAX_lag1"),
        F.when(prcp > 0, 1).when(prcp <= 0, 0).cast("int").alias("is_raining"),
        F.col("date").between(F.lit(COVID_START).cast("date"), F.lit(COVID_END).cast("date")).cast("int").alias("covid_period"),
        F.col("Weekend"),
    ]


def ml_rows(panel: DataFrame) -> DataFrame:
    mean = F.avg("daily_avg_stars").over(Window.partitionBy("business_id"))
    x = F.col("daily_avg_stars")
    y = F.when(x.isNull(), F.lit(None)).when(x >= mean, 1).otherwise(0)
    d = panel.withColumn("y_target", y.cast("int")).filter(F.col("y_target").isNotNull())
    return d.select("business_id", "date", "y_target", *ml_predictors()).dropna("any", subset=ML_COLUMNS)


def build_ml_panel(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Modelling table: venue-relative target and transformed predictors,
    complete cases only. Key (business_id, date)."""
    return ml_rows(panel_rows(spark, data_dir, city))


def _active_venue_runs(panel: DataFrame) -> DataFrame:
    active = (panel.groupBy("business_id").agg(F.sum("daily_checkins").alias("_tot"))
              .filter(F.col("_tot") > 0).select("business_id"))
    rows = panel.select("business_id", "date", "daily_checkins").join(active, "business_id", "left_semi")
    runs = run_lengths(rows, "business_id", "date", F.col("daily_checkins") == 0)
    return runs.groupBy("business_id").agg(
        F.max("run_length").alias("max_zero_run"),
        F.coalesce(F.max(F.when(F.col("_state"), F.col("run_length"))), F.lit(0)).cast("bigint").alias("max_idle_run"))


def max_activity_run(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Longest run of panel rows with unchanged check-in state per venue
    (all runs, as the inactivity screen measures it) and the longest run of
    zero-check-in rows. Venues without any check-in are left out."""
    return _active_venue_runs(build_panel(spark, data_dir, city))


def inactivity_flags(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """0 normal, 1 long-inactive (run at or above the threshold), 2 never
    active, with threshold max(Q3 + 1.5 IQR of max runs, 30)."""
    panel = build_panel(spark, data_dir, city).cache()
    runs = _active_venue_runs(panel).cache()
    q1, q3 = quantiles(runs, "max_zero_run", [0.25, 0.75])
    threshold = INACTIVITY_FLOOR if q1 is None else max(q3 + 1.5 * (q3 - q1), INACTIVITY_FLOOR)
    venues = panel.groupBy("business_id").agg(F.sum("daily_checkins").alias("_tot"))
    j = venues.join(runs, "business_id", "left")
    flag = (F.when(F.col("_tot") == 0, 2)
            .when(F.col("max_zero_run") >= threshold, 1).otherwise(0))
    return j.select("business_id", flag.cast("int").alias("inactive_flag"),
                    F.lit(float(threshold)).alias("threshold"))


def engagement_rows(panel: DataFrame) -> DataFrame:
    return panel.groupBy("business_id").agg(
        F.avg(F.col("daily_review_count").cast("double")).alias("mean_daily_reviews"),
        F.avg(F.col("daily_checkins").cast("double")).alias("mean_daily_checkins"),
        F.avg((F.col("daily_review_count") > 0).cast("double")).alias("share_days_review"),
        F.avg((F.col("daily_checkins") > 0).cast("double")).alias("share_days_checkin"))


def engagement_profile(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Per venue: mean daily reviews and check-ins, share of active days."""
    return engagement_rows(build_panel(spark, data_dir, city))


def panel_overview(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """One row: venues, rows, date span and percentage of active days.

    The distinct venue count is exact here; ``approx_panel_overview`` gives
    the bounded-memory estimate for very large inputs."""
    p = build_panel(spark, data_dir, city)
    return p.agg(
        F.countDistinct("business_id").alias("n_venues"), F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.bround(100 * F.avg((F.col("daily_review_count") > 0).cast("double")), 1).alias("pct_review_days"),
        F.bround(100 * F.avg((F.col("daily_checkins") > 0).cast("double")), 1).alias("pct_checkin_days"))


def describe_columns(df: DataFrame, cols: list[str], digits: int = 3) -> DataFrame:
    """n, mean, sd, min, max per column (long form), rounded half-even.
    One aggregate pass, then ``stack`` to long form."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{c}', n{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(cols))
    long = wide.selectExpr(f"stack({len(cols)}, {rows}) AS (variable, n, mean, sd, min, max)")
    return long.select("variable", F.col("n").cast("bigint"),
                       *[F.bround(c, digits).alias(c) for c in ("mean", "sd", "min", "max")])


def descriptive_table(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Descriptive statistics of the modelling table's behaviour, weather
    and target columns. Key variable."""
    return describe_columns(build_ml_panel(spark, data_dir, city), DESCRIBED)


def correlation_long(df: DataFrame, cols: list[str], digits: int = 2) -> DataFrame:
    """Pearson correlation for every ordered pair over complete rows, long
    form, rounded half-even; null for a constant column. One aggregate."""
    d = df.select(*[F.col(c).cast("double") for c in cols]).dropna("any")
    aggs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.corr(a, cols[j]).alias(f"c{i}_{j}"))
    wide = d.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            pairs.append(f"'{a}', '{b}', c{lo}_{hi}")
    long = wide.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (var1, var2, corr)")
    r = F.col("corr")
    return long.select("var1", "var2",
                       F.bround(F.when(F.isnan(r), None).otherwise(r), digits).alias("corr"))


def correlation_matrix(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Correlations of the modelling predictors, every ordered pair."""
    return correlation_long(build_ml_panel(spark, data_dir, city), CORRELATED)


def box_stats(df: DataFrame, group: str, col: str) -> DataFrame:
    """Quartiles, whisker ends (most extreme values within 1.5 IQR of the
    box) and count beyond them, per group."""
    d = df.filter(F.col(col).isNotNull()).select(group, F.col(col).cast("double").alias("_x"))
    q = percentiles(d, [group], "_x", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    j = d.join(q, group)
    return j.groupBy(group, "q1", "median", "q3").agg(
        F.min(F.when(F.col("_x") >= lo, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= hi, F.col("_x"))).alias("upper_whisker"),
        F.count_if((F.col("_x") < lo) | (F.col("_x") > hi)).alias("n_out"))


def kpi_tier_box_stats(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Box statistics of daily mean ratings by weekday. Key weekday."""
    rated = build_panel(spark, data_dir, city).select("weekday", "daily_avg_stars")
    return box_stats(materialize(rated, scratch_path(spark, "rated-days")), "weekday", "daily_avg_stars")


def stratified_split(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY,
                     train_share: float = 0.7, seed: int = 123) -> DataFrame:
    """'train' / 'test' per modelling row, stratified by target, stable for
    a seed. Key (business_id, date)."""
    ml = materialize(build_ml_panel(spark, data_dir, city), scratch_path(spark, "modelling-rows"))
    return stratified_split_flags(ml, ["business_id", "date"], "y_target", train_share, seed).select(
        "business_id", "date", "y_target", "split")


def capped_group_sample(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY,
                        cap: int = 20000, seed: int = 123) -> DataFrame:
    """At most ``cap`` rows per target class, uniformly without repeats."""
    ml = materialize(build_ml_panel(spark, data_dir, city), scratch_path(spark, "modelling-rows"))
    return capped_sample(ml, ["business_id", "date"], "y_target", cap, seed).select(
        "business_id", "date", "y_target")


def univariate_auc_screen(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """AUC of each modelling predictor alone for the target, ranked by
    max(auc, 1 - auc). Key variable."""
    ml = build_ml_panel(spark, data_dir, city)
    pairs = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in ML_PREDICTORS)
    long = ml.selectExpr("y_target", f"stack({len(ML_PREDICTORS)}, {pairs}) AS (variable, value)")
    a = auc(long, ["variable"], "value", "y_target")
    a = a.withColumn("auc_abs", F.greatest(F.col("auc"), 1 - F.col("auc")))
    rank = F.row_number().over(Window.orderBy(F.col("auc_abs").desc_nulls_last(), F.col("variable")))
    return a.select("variable", "auc", "auc_abs", rank.cast("int").alias("rank"))


# Reference SQL (DuckDB).

def _contains_any(terms: list[str]) -> str:
    return "(" + " OR ".join(f"contains(c, '{t}')" for t in terms) + ")"


_CAT_SQL = ",\n    ".join(f"CAST({_contains_any(t)} AS INTEGER) AS {n}" for n, t in CATEGORY_GROUPS.items())

PANEL_ROWS_SQL = f"""
WITH d AS ({BUILD_DAILY_FEATURES_SQL}),
w AS ({BUILD_WEATHER_CONTEXT_SQL}),
a AS ({CLEAN_VENUE_ATTRIBUTES_SQL}),
j AS (
  SELECT d.*, w.* EXCLUDE (date), a.categories, a.stars, a.review_count, a.wifi, a.alcohol,
         a.noise_level, a.price_range, lower(COALESCE(a.categories, '')) AS c
  FROM d LEFT JOIN w ON d.date = w.date LEFT JOIN a ON d.business_id = a.business_id)
SELECT *,
    {_CAT_SQL},
    CAST(COALESCE(wifi IN ('free', 'paid'), false) AS INTEGER) AS wifi_binary,
    CAST(COALESCE(alcohol IN ('full_bar', 'beer_and_wine'), false) AS INTEGER) AS alcohol_binary,
    CAST(COALESCE(noise_level IN ('loud', 'very_loud'), false) AS INTEGER) AS noise_high,
    CAST(COALESCE(price_range >= 3, false) AS INTEGER) AS price_high,
    dayname(date) AS weekday
FROM j WHERE NOT {_contains_any(NON_DINING)} AND date >= DATE '{PANEL_START}'
"""

BUILD_PANEL_SQL = f"SELECT {', '.join(PANEL_COLUMNS)} FROM ({PANEL_ROWS_SQL})"

PANEL_OUTLIER_FLAGS_SQL = f"""
WITH p AS ({BUILD_PANEL_SQL}),
q AS (SELECT quantile_cont(daily_review_count, [0.25, 0.75]) AS r,
             quantile_cont(daily_checkins, [0.25, 0.75]) AS k FROM p)
SELECT business_id, date,
  CASE WHEN daily_review_count < r[1] - 1.5 * (r[2] - r[1]) OR daily_review_count > r[2] + 1.5 * (r[2] - r[1]) THEN 1 ELSE 0 END AS outlier_daily_review_count,
  CASE WHEN daily_checkins < k[1] - 1.5 * (k[2] - k[1]) OR daily_checkins > k[2] + 1.5 * (k[2] - k[1]) THEN 1 ELSE 0 END AS outlier_daily_checkins
FROM p, q
"""

BUILD_ML_PANEL_SQL = f"""
WITH p AS ({PANEL_ROWS_SQL}),
t AS (SELECT *, CASE WHEN daily_avg_stars IS NULL THEN NULL
                     WHEN daily_avg_stars >= AVG(daily_avg_stars) OVER (PARTITION BY business_id) THEN 1 ELSE 0 END AS y_target
      FROM p),
m AS (
  SELECT business_id, date, CAST(y_target AS INTEGER) AS y_target,
    ln(1 + CAST(review_count AS DOUBLE)) AS log_review_count,
    CAST(daily_review_count AS DOUBLE) AS daily_review_count, CAST(daily_checkins AS DOUBLE) AS daily_checkins,
    COALESCE(lag_reviews_1d, 0.0) AS lag_reviews_1d, COALESCE(roll_checkins_7d, 0.0) AS roll_checkins_7d,
    CAST(cum_reviews AS DOUBLE) AS cum_reviews, CAST(cum_checkins AS DOUBLE) AS cum_checkins,
    alcohol_binary, wifi_binary, noise_high, price_high, TAVG * TAVG AS TAVG_sq, TMAX_lag1,
    CAST(CASE WHEN PRCP > 0 THEN 1 WHEN PRCP <= 0 THEN 0 END AS INTEGER) AS is_raining,
    CAST(date BETWEEN DATE '{COVID_START}' AND DATE '{COVID_END}' AS INTEGER) AS covid_period, Weekend
  FROM t WHERE y_target IS NOT NULL)
SELECT * FROM m WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ML_COLUMNS)}
"""

_RUNS_SQL = f"""
WITH p AS ({BUILD_PANEL_SQL}),
act AS (SELECT business_id FROM p GROUP BY business_id HAVING SUM(daily_checkins) > 0),
s AS (SELECT business_id, date, daily_checkins = 0 AS st FROM p WHERE business_id IN (SELECT business_id FROM act)),
g AS (SELECT *, SUM(CASE WHEN prev IS NULL OR prev <> st THEN 1 ELSE 0 END)
                  OVER (PARTITION BY business_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM (SELECT *, LAG(st) OVER (PARTITION BY business_id ORDER BY date) AS prev FROM s)),
r AS (SELECT business_id, run, st, COUNT(*) AS len FROM g GROUP BY ALL)
SELECT business_id, MAX(len) AS max_zero_run,
       CAST(COALESCE(MAX(CASE WHEN st THEN len END), 0) AS BIGINT) AS max_idle_run
FROM r GROUP BY business_id
"""

MAX_ACTIVITY_RUN_SQL = _RUNS_SQL

INACTIVITY_FLAGS_SQL = f"""
WITH p AS ({BUILD_PANEL_SQL}),
r AS ({_RUNS_SQL}),
q AS (SELECT quantile_cont(max_zero_run, [0.25, 0.75]) AS q FROM r),
t AS (SELECT COALESCE(greatest(q[2] + 1.5 * (q[2] - q[1]), {INACTIVITY_FLOOR}), {INACTIVITY_FLOOR}) AS threshold FROM q),
v AS (SELECT business_id, SUM(daily_checkins) AS tot FROM p GROUP BY business_id)
SELECT v.business_id,
  CAST(CASE WHEN tot = 0 THEN 2 WHEN max_zero_run >= threshold THEN 1 ELSE 0 END AS INTEGER) AS inactive_flag,
  CAST(threshold AS DOUBLE) AS threshold
FROM v LEFT JOIN r USING (business_id), t
"""

ENGAGEMENT_PROFILE_SQL = f"""
SELECT business_id, AVG(daily_review_count::DOUBLE) AS mean_daily_reviews,
  AVG(daily_checkins::DOUBLE) AS mean_daily_checkins,
  AVG(CAST(daily_review_count > 0 AS DOUBLE)) AS share_days_review,
  AVG(CAST(daily_checkins > 0 AS DOUBLE)) AS share_days_checkin
FROM ({BUILD_PANEL_SQL}) GROUP BY business_id
"""

PANEL_OVERVIEW_SQL = f"""
SELECT COUNT(DISTINCT business_id) AS n_venues, COUNT(*) AS n_rows, MIN(date) AS first_date,
  MAX(date) AS last_date,
  round_even(100 * AVG(CAST(daily_review_count > 0 AS DOUBLE)), 1) AS pct_review_days,
  round_even(100 * AVG(CAST(daily_checkins > 0 AS DOUBLE)), 1) AS pct_checkin_days
FROM ({BUILD_PANEL_SQL})
"""

DESCRIPTIVE_TABLE_SQL = f"""
WITH m AS ({BUILD_ML_PANEL_SQL})
{' UNION ALL '.join(
    f"SELECT '{c}' AS variable, COUNT({c}) AS n, round_even(AVG({c}::DOUBLE), 3) AS mean, "
    f"round_even(STDDEV_SAMP({c}::DOUBLE), 3) AS sd, round_even(MIN({c}::DOUBLE), 3) AS min, "
    f"round_even(MAX({c}::DOUBLE), 3) AS max FROM m" for c in DESCRIBED)}
"""

CORRELATION_MATRIX_SQL = f"""
WITH m AS (SELECT {', '.join(f'{c}::DOUBLE AS {c}' for c in CORRELATED)} FROM ({BUILD_ML_PANEL_SQL})
           WHERE {' AND '.join(f'{c} IS NOT NULL' for c in CORRELATED)})
{' UNION ALL '.join(
    f"SELECT '{a}' AS var1, '{b}' AS var2, round_even(CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END, 2) AS corr FROM m"
    for a in CORRELATED for b in CORRELATED)}
"""

KPI_TIER_BOX_STATS_SQL = f"""
WITH p AS (SELECT weekday, daily_avg_stars AS x FROM ({BUILD_PANEL_SQL}) WHERE daily_avg_stars IS NOT NULL),
q AS (SELECT weekday, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM p GROUP BY weekday)
SELECT weekday, q1, median, q3,
  MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  COUNT(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_out
FROM p JOIN q USING (weekday) GROUP BY weekday, q1, median, q3
"""

UNIVARIATE_AUC_SCREEN_SQL = f"""
WITH m AS ({BUILD_ML_PANEL_SQL}),
l AS (UNPIVOT (SELECT y_target, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in ML_PREDICTORS)} FROM m)
      ON {', '.join(ML_PREDICTORS)} INTO NAME variable VALUE value),
r AS (SELECT *, RANK() OVER (PARTITION BY variable ORDER BY value)
               + (COUNT(*) OVER (PARTITION BY variable, value) - 1) / 2.0 AS rk FROM l WHERE value IS NOT NULL),
a AS (SELECT variable, (SUM(CASE WHEN y_target = 1 THEN rk ELSE 0 END) - SUM(y_target) * (SUM(y_target) + 1) / 2.0)
                       / (SUM(y_target) * (COUNT(*) - SUM(y_target))) AS auc FROM r GROUP BY variable),
b AS (SELECT variable, auc, greatest(auc, 1 - auc) AS auc_abs FROM a)
SELECT variable, auc, auc_abs, CAST(ROW_NUMBER() OVER (ORDER BY auc_abs DESC NULLS LAST, variable) AS INTEGER) AS rank FROM b
"""

PANEL_CHECKIN_COUNTS_SQL = f"""
WITH s AS (SELECT business_id, checkin_date AS date, n_checkins AS n,
                  AVG(n_checkins) OVER (PARTITION BY business_id ORDER BY checkin_date ROWS 6 PRECEDING) AS roll,
                  SUM(n_checkins) OVER (PARTITION BY business_id ORDER BY checkin_date) AS total
           FROM ({TRUE_DAILY_CHECKINS_SQL}))
SELECT p.business_id, p.date, COALESCE(n, 0) AS daily_checkins_count, COALESCE(roll, 0) AS roll_checkins_7d_count,
       CAST(COALESCE(total, 0) AS BIGINT) AS cum_checkins_count
FROM ({BUILD_PANEL_SQL}) p LEFT JOIN s ON s.business_id = p.business_id AND s.date = p.date
"""
