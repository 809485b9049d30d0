"""Static venue table with labelled and imputed attributes, and the
before/after missingness audit of both imputations."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.operators.impute import impute_pmm, impute_sets
from venuecast.operators.profile import null_profile
from venuecast.plans.venues import DEFAULT_CITY, FLAG_ATTRIBUTES, clean_venue_attributes, extract_restaurants
from venuecast.plans.weather import DEFAULT_STATION, WEATHER_COLUMNS, impute_weather, weather_days
from venuecast.sources.tables import materialize, scratch_path

# The eight service and price columns completed by chained equations.
STATIC_IMPUTED = [*FLAG_ATTRIBUTES, "price_range"]
LEVEL_COLUMNS = ["wifi", "alcohol", "noise_level"]
MISSING_LEVEL = "missing"

STATIC_COLUMNS = ["business_id", *LEVEL_COLUMNS, *STATIC_IMPUTED,
                  "miss_wifi", "miss_alcohol", "miss_noise", "miss_price"]


def static_unimputed(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Cleaned attributes with missing levels labelled; the imputable
    columns still hold their nulls."""
    clean = clean_venue_attributes(spark, data_dir, city)
    labelled = clean.withColumns({c: F.coalesce(F.col(c), F.lit(MISSING_LEVEL)) for c in LEVEL_COLUMNS})
    return labelled.withColumn("miss_price", F.col("price_range").isNull().cast("int")).select(*STATIC_COLUMNS)


def build_static_venues(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY,
                        sweeps: int = 20, seed: int = 123) -> DataFrame:
    """Static venue table: labelled levels, imputed service and price
    columns, missing flags from before imputation. Key business_id."""
    base = static_unimputed(spark, data_dir, city)
    return impute_pmm(base, "business_id", STATIC_IMPUTED, sweeps=sweeps, seed=seed).select(*STATIC_COLUMNS)


def pool_sets(before: DataFrame, sets: DataFrame, cols: list[str]) -> DataFrame:
    """Per column, its mean before imputation and pooled over the completed
    ``sets``, with the uncertainty that imputation adds: the variance between the
    sets' means joins that within them."""
    number = lambda c: F.col(c).cast("double")
    seen = before.agg(F.array(*[F.struct(
        F.lit(c).alias("variable"), F.count(c).alias("n_observed"), (F.count("*") - F.count(c)).alias("n_imputed"),
        F.avg(number(c)).alias("mean_observed")) for c in cols]).alias("v")).select(F.inline("v"))
    one = sets.groupBy("set").agg(F.array(*[F.struct(
        F.lit(c).alias("variable"), F.avg(number(c)).alias("mean"), (F.var_samp(number(c)) / F.count("*")).alias("var"))
        for c in cols]).alias("v")).select("set", F.inline("v"))
    pooled = one.groupBy("variable").agg(
        F.avg("mean").alias("pooled_mean"), F.avg("var").alias("within_var"), F.var_samp("mean").alias("between_var"),
        F.count("set").alias("m"))
    error = F.sqrt(F.col("within_var") + (1 + 1 / F.col("m")) * F.col("between_var"))
    return seen.join(pooled, "variable", "left").select(
        "variable", "n_observed", "n_imputed", "mean_observed", "pooled_mean", "within_var", "between_var", error.alias("pooled_se"))


def static_venue_sets(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY, sets: int = 5,
                      sweeps: int = 20, seed: int = 123) -> DataFrame:
    """All completed sets of the service and price columns. Key business_id, set;
    ``build_static_venues`` has the first of them."""
    return impute_sets(static_unimputed(spark, data_dir, city), "business_id", STATIC_IMPUTED, sets, sweeps, seed)


def pooled_imputation(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Mean of each imputed attribute over five completed sets, with its standard
    error. Key variable."""
    sets = materialize(static_venue_sets(spark, data_dir, city), scratch_path(spark, "completed-sets"))
    return pool_sets(static_unimputed(spark, data_dir, city), sets, STATIC_IMPUTED)


def static_venue_names(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Name, place and rating of each restaurant, as stored, beside its labelled
    and imputed attributes. Key business_id."""
    named = extract_restaurants(spark, data_dir, city).select(
        "business_id", "name", "city", "state", "categories", "stars", F.col("review_count").cast("int").alias("review_count"),
        F.col("is_open").cast("int").alias("is_open"), "latitude", "longitude")
    return named.join(build_static_venues(spark, data_dir, city), "business_id")


def missing_shares(before: DataFrame, after: DataFrame, cols: list[str], table: str) -> DataFrame:
    """Share of nulls per column in two versions of a table."""
    b = null_profile(before, cols).select("variable", F.col("share_missing").alias("share_before"))
    a = null_profile(after, cols).select("variable", F.col("share_missing").alias("share_after"))
    return b.join(a, "variable").select(F.lit(table).alias("table_name"), "variable",
                                        "share_before", "share_after")


def imputation_audit(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY,
                     station: str = DEFAULT_STATION, sweeps: int = 20, seed: int = 123) -> DataFrame:
    """Null shares before and after imputation, per table and column.

    The two imputations are independent chains of small jobs whose time is
    scheduling latency, not data; they are submitted from two threads so
    their jobs run side by side on the cluster.
    """
    static_before = static_unimputed(spark, data_dir, city)
    weather_before = weather_days(spark, data_dir, station, city)
    with ThreadPoolExecutor(max_workers=2) as pool:
        static_job = pool.submit(build_static_venues, spark, data_dir, city, sweeps, seed)
        weather_job = pool.submit(impute_weather, spark, data_dir, station, city, sweeps, seed)
        static_after, weather_after = static_job.result(), weather_job.result()
    return (missing_shares(static_before, static_after, STATIC_IMPUTED, "static")
            .unionByName(missing_shares(weather_before, weather_after, WEATHER_COLUMNS, "weather")))
