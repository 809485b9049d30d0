"""Stored venue-day features, brought up to date without a rebuild.

The store only grows: each refresh adds a version with the rows of the venues that
new reviews concern, and a list of these venues. A venue's current rows are those of
its newest version, so nothing stored is written again, and a refresh that broke off
left no list and counts for nothing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.plans.checkins import clean_checkins_daily
from venuecast.plans.daily import daily_features
from venuecast.plans.reviews import restaurant_reviews
from venuecast.plans.venues import DEFAULT_CITY
from venuecast.sources.tables import has_path, scratch_path, write_table

KEYS = ["business_id", "date"]
# Numbers closer than this are the same: means are sums of doubles.
SAME = 1e-9


def _version_path(store_dir: str, kind: str, version: int) -> str:
    return os.path.join(store_dir, kind, f"version={version}")


def finished_versions(spark: SparkSession, store_dir: str) -> tuple[list[int], int]:
    """Numbers of the finished versions, and the first one that is free."""
    finished, version = [], 0
    while any(has_path(spark, _version_path(store_dir, kind, version)) for kind in ("features", "venues")):
        if has_path(spark, os.path.join(_version_path(store_dir, "venues", version), "_SUCCESS")):
            finished.append(version)
        version += 1
    return finished, version


def add_version(store_dir: str, features: DataFrame, venues: DataFrame) -> int:
    """Store the rows of ``venues`` (business_id) as a new version. Venues without
    rows have none from now on."""
    _, version = finished_versions(features.sparkSession, store_dir)
    write_table(features, _version_path(store_dir, "features", version))
    # Last, since the list makes the version count.
    write_table(venues, _version_path(store_dir, "venues", version))
    return version


def current_features(spark: SparkSession, store_dir: str, before: int | None = None) -> DataFrame:
    """The newest rows of every venue, or those from before version ``before``."""
    finished = [v for v in finished_versions(spark, store_dir)[0] if before is None or v < before]
    versions = spark.read.parquet(os.path.join(store_dir, "venues")).where(F.col("version").isin(finished))
    newest = versions.groupBy("business_id").agg(F.max("version").alias("version"))
    rows = spark.read.parquet(os.path.join(store_dir, "features"))
    return rows.join(newest, ["business_id", "version"], "left_semi").drop("version")


def concerned_venues(known: DataFrame, new: DataFrame) -> DataFrame:
    """Venues of the ``new`` deliveries, and those where an earlier delivery of the
    same review stood."""
    before = known.join(new.select("review_id"), "review_id", "left_semi")
    return new.select("business_id").unionByName(before.select("business_id")).distinct()


def refresh_features(store_dir: str, known: DataFrame, new: DataFrame, checkins: DataFrame) -> DataFrame:
    """Add the ``new`` review deliveries to the store, which was made from the
    deliveries ``known`` and ``checkins``, and return all current rows.

    ``refreshed`` is true where a venue-day is new or has another value."""
    spark = new.sparkSession
    venues = write_table(concerned_venues(known, new), scratch_path(spark, "concerned-venues"))
    every = known.unionByName(new)
    # Whether a delivery still counts is only known from all of the same review.
    touched = every.join(venues, "business_id", "left_semi").select("review_id").distinct()
    again = daily_features(every.join(touched, "review_id", "left_semi"), checkins.join(venues, "business_id", "left_semi"))
    version = add_version(store_dir, again.join(venues, "business_id", "left_semi"), venues)

    old = current_features(spark, store_dir, version).join(venues, "business_id", "left_semi")
    now = current_features(spark, store_dir)
    values = [c for c in now.columns if c not in KEYS]
    rest = now.join(venues, "business_id", "left_anti").withColumn("refreshed", F.lit(False))
    same = F.col("_known").isNotNull()
    for c in values:
        close = F.coalesce(F.abs(F.col(c) - F.col(f"_{c}")) < SAME, F.col(c).isNull() & F.col(f"_{c}").isNull())
        same &= close
    old = old.select(*KEYS, F.lit(True).alias("_known"), *[F.col(c).alias(f"_{c}") for c in values])
    compared = now.join(venues, "business_id", "left_semi").join(old, KEYS, "left").withColumn("refreshed", ~same)
    return rest.unionByName(compared.select(rest.columns))


def refresh_daily_features(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY, cutoff: str = "2021-07-01 00:00:00",
                           store_dir: str | None = None) -> DataFrame:
    """Venue-day features of the reviews that landed before ``cutoff`` (UTC), stored
    in the new folder ``store_dir`` (default: the shared folder), then brought up to
    date with the rest. Key (business_id, date)."""
    store_dir = store_dir or scratch_path(spark, "feature-store")
    raw, checkins = restaurant_reviews(spark, data_dir, city), clean_checkins_daily(spark, data_dir, city)
    early = F.coalesce(F.col("landed_at") < F.lit(cutoff + "+00:00").cast("timestamp"), F.lit(True))
    first = daily_features(raw.where(early), checkins)
    add_version(store_dir, first, raw.where(early).select("business_id").unionByName(checkins.select("business_id")).distinct())
    return refresh_features(store_dir, raw.where(early), raw.where(~early), checkins)
