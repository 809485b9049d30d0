"""Jobs that store their tables under a folder, with the report that goes with
each. A table that already exists is never replaced: the write fails. Every
function returns the stored tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.operators.impute import impute_pmm
from venuecast.operators.metrics import auc
from venuecast.operators.profile import key_audit, null_profile
from venuecast.plans import checkins, classifiers, daily, imputation, modelling, panel, reviews, sentiment, venues, weather
from venuecast.plans.venues import DEFAULT_CITY
from venuecast.sources.tables import read_table, write_table

Tables = dict[str, DataFrame]


def _store(out_dir: str, **frames: DataFrame) -> Tables:
    return {name: write_table(frame, os.path.join(out_dir, name)) for name, frame in frames.items()}


def store_restaurants(spark: SparkSession, data_dir: str, out_dir: str, city: str = DEFAULT_CITY) -> Tables:
    """The typed restaurant table."""
    return _store(out_dir, restaurants=venues.extract_restaurants(spark, data_dir, city))


def store_venue_attributes(spark: SparkSession, data_dir: str, out_dir: str, city: str = DEFAULT_CITY) -> Tables:
    """Cleaned attributes, and the share of nulls in each column."""
    stored = _store(out_dir, venue_attributes=venues.clean_venue_attributes(spark, data_dir, city))
    return stored | _store(out_dir, venue_attribute_gaps=null_profile(stored["venue_attributes"], venues.PROFILED_ATTRIBUTES))


def store_validated_reviews(spark: SparkSession, data_dir: str, out_dir: str) -> Tables:
    """Whole review rows: those accepted, and those in quarantine with the first
    check that they fail as ``reason``."""
    rows = read_table(spark, data_dir, "reviews").withColumn("reason", reviews.rejection_reason())
    return _store(out_dir, reviews_accepted=rows.where("reason is null").drop("reason"),
                  reviews_quarantine=rows.where("reason is not null"))


def store_clean_reviews(spark: SparkSession, data_dir: str, out_dir: str, city: str = DEFAULT_CITY) -> Tables:
    """Cleaned reviews, and how many texts were not valid UTF-8 and got repaired."""
    repaired = reviews.invalid_text_count(spark, data_dir, city)
    return _store(out_dir, clean_reviews=reviews.clean_reviews(spark, data_dir, city),
                  clean_reviews_report=spark.range(1).select(F.lit(repaired).cast("long").alias("n_repaired_texts")))


def store_review_users(spark: SparkSession, data_dir: str, out_dir: str, city: str = DEFAULT_CITY) -> Tables:
    """Reviews with their reviewers' figures, and whether the reviewer table was there."""
    return _store(out_dir, review_users=reviews.enrich_review_users(spark, data_dir, city),
                  review_users_report=reviews.reviewer_audit(spark, data_dir))


def store_enriched_reviews(spark: SparkSession, data_dir: str, out_dir: str, city: str = DEFAULT_CITY) -> Tables:
    """Reviews with reviewer figures and sentiment, the correlation of the hybrid
    index with the stars, and the regression of the stars on it."""
    stored = _store(out_dir, enriched_reviews=sentiment.enriched_reviews(spark, data_dir, city))
    both = stored["enriched_reviews"].where("stars is not null and sentiment_final is not null")
    return stored | _store(out_dir, sentiment_correlation=both.agg(F.corr("sentiment_final", "stars").alias("corr"), F.count("*").alias("n")),
                           sentiment_regression=sentiment.simple_ols(both, "stars", "sentiment_final"))


def store_daily_checkins(spark: SparkSession, data_dir: str, out_dir: str, city: str = DEFAULT_CITY) -> Tables:
    """Venue-days with check-ins; how many check-ins had an implausible year, and
    how many venue-days had several check-ins."""
    early = checkins.implausible_year_count(spark, data_dir, city)
    repeats = key_audit(checkins.restaurant_checkins(spark, data_dir, city), ["business_id", "checkin_date"], "checkins")
    return _store(out_dir, daily_checkins=checkins.clean_checkins_daily(spark, data_dir, city),
                  daily_checkins_report=repeats.select(F.lit(early).cast("long").alias("n_implausible_years"),
                                                       F.col("n_dup_keys").alias("n_repeated_days")))


def store_daily_features(spark: SparkSession, data_dir: str, out_dir: str, city: str = DEFAULT_CITY) -> Tables:
    """The venue-day feature table. A null key fails the job."""
    return _store(out_dir, daily_features=daily.build_daily_features(spark, data_dir, city))


def store_weather_context(spark: SparkSession, data_dir: str, out_dir: str, city: str = DEFAULT_CITY) -> Tables:
    """Daily weather context, and the share of missing values."""
    return _store(out_dir, weather_context=weather.build_weather_context(spark, data_dir, city=city),
                  weather_gaps=weather.weather_missing_audit(spark, data_dir, city=city))


def store_static_venues(spark: SparkSession, data_dir: str, out_dir: str, city: str = DEFAULT_CITY,
                        sweeps: int = 20, seed: int = 123) -> Tables:
    """Static venue attributes before and after imputation, and the share of
    missing values in both."""
    stored = _store(out_dir, static_unimputed=imputation.static_unimputed(spark, data_dir, city))
    filled = impute_pmm(stored["static_unimputed"], "business_id", imputation.STATIC_IMPUTED, sweeps=sweeps, seed=seed)
    stored |= _store(out_dir, static_venues=filled.select(*imputation.STATIC_COLUMNS))
    return stored | _store(out_dir, static_gaps=imputation.missing_shares(
        stored["static_unimputed"], stored["static_venues"], imputation.STATIC_IMPUTED, "static"))


def store_completed_sets(spark: SparkSession, data_dir: str, out_dir: str, city: str = DEFAULT_CITY,
                         sets: int = 5, sweeps: int = 20, seed: int = 123) -> Tables:
    """Every completed set of the imputed venue attributes with its number, and
    the attributes' means pooled over them."""
    stored = _store(out_dir, completed_sets=imputation.static_venue_sets(spark, data_dir, city, sets, sweeps, seed))
    before = imputation.static_unimputed(spark, data_dir, city)
    return stored | _store(out_dir, pooled_means=imputation.pool_sets(before, stored["completed_sets"], imputation.STATIC_IMPUTED))


def store_panel(spark: SparkSession, data_dir: str, out_dir: str, city: str = DEFAULT_CITY) -> Tables:
    """The venue-day panel, and how many rows were left out as non-dining."""
    dropped = panel.non_dining_rows(spark, data_dir, city)
    return _store(out_dir, panel=panel.build_panel(spark, data_dir, city),
                  panel_report=spark.range(1).select(F.lit(dropped).cast("long").alias("n_non_dining_rows")))


def store_modelling_table(spark: SparkSession, data_dir: str, out_dir: str, city: str = DEFAULT_CITY) -> Tables:
    """The modelling table, and the number of rows of each target class."""
    stored = _store(out_dir, modelling=panel.build_ml_panel(spark, data_dir, city))
    return stored | _store(out_dir, modelling_balance=stored["modelling"].groupBy("y_target").agg(F.count("*").alias("n_rows")))


def store_stepwise_holdout(spark: SparkSession, data_dir: str, out_dir: str, city: str = DEFAULT_CITY) -> Tables:
    """Held-out and training rows with the selected model's scores, its AUC over the
    held-out ones, and the correlations of the selected predictors over all rows."""
    scored, terms = modelling.select_on_train(modelling.holdout_rows(spark, data_dir, city))
    stored = _store(out_dir, stepwise_holdout=scored)
    test = stored["stepwise_holdout"].where("split = 'test'")
    return stored | _store(out_dir, stepwise_holdout_auc=auc(test, ["split"], "p", modelling.TARGET),
                           selected_correlations=panel.correlation_long(stored["stepwise_holdout"], terms))


def store_explanations(spark: SparkSession, data_dir: str, out_dir: str, city: str = DEFAULT_CITY) -> Tables:
    """The satisfaction forest, its explained scores of held-out venue-days, and
    each predictor's mean contribution."""
    explained = classifiers.explained_rows(spark, data_dir, city, os.path.join(out_dir, "satisfaction_forest"))
    stored = _store(out_dir, explained_days=classifiers.long_contributions(explained))
    return stored | _store(out_dir, mean_contributions=classifiers.summarise_contributions(stored["explained_days"]))
