"""Stored tables and their reports, read back."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from venuecast.plans import checkins, daily, panel, reviews, sentiment, stored, venues, weather
from venuecast.streaming import feeds


@pytest.mark.parametrize("store, name, job", [
    (stored.store_restaurants, "restaurants", venues.extract_restaurants),
    (stored.store_venue_attributes, "venue_attributes", venues.clean_venue_attributes),
    (stored.store_clean_reviews, "clean_reviews", reviews.clean_reviews),
    (stored.store_review_users, "review_users", reviews.enrich_review_users),
    (stored.store_enriched_reviews, "enriched_reviews", sentiment.enriched_reviews),
    (stored.store_daily_checkins, "daily_checkins", checkins.clean_checkins_daily),
    (stored.store_daily_features, "daily_features", daily.build_daily_features),
    (stored.store_weather_context, "weather_context", weather.build_weather_context),
    (stored.store_panel, "panel", panel.build_panel),
    (stored.store_modelling_table, "modelling", panel.build_ml_panel),
])
def test_stored_tables_hold_what_the_job_returns(spark, sf001, tmp_path, store, name, job):
    tables = store(spark, sf001, str(tmp_path))
    back, wanted = spark.read.parquet(str(tmp_path / name)), job(spark, sf001)
    assert back.columns == wanted.columns and back.count() == wanted.count() > 0
    assert all(spark.read.parquet(str(tmp_path / report)).count() for report in tables)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store(spark, sf001, str(tmp_path))


def test_reports_count_what_was_dropped(spark, sf001, tmp_path):
    balance = stored.store_modelling_table(spark, sf001, str(tmp_path))
    assert balance["modelling_balance"].agg(F.sum("n_rows")).first()[0] == balance["modelling"].count()
    days = stored.store_daily_checkins(spark, sf001, str(tmp_path))["daily_checkins_report"].first()
    rows = checkins.restaurant_checkins(spark, sf001).toPandas()
    assert days.n_repeated_days == (rows.groupby(["business_id", "checkin_date"]).size() > 1).sum()


def test_every_review_is_accepted_or_in_quarantine(spark, odd, tmp_path):
    tables = stored.store_validated_reviews(spark, odd, str(tmp_path))
    raw = spark.read.parquet(f"{odd}/reviews.parquet")
    both = tables["reviews_accepted"].unionByName(tables["reviews_quarantine"].drop("reason"))
    assert both.exceptAll(raw).isEmpty() and raw.exceptAll(both).isEmpty()
    assert {r.reason for r in tables["reviews_quarantine"].collect()} <= {"bad_date", "bad_stars", "no_user"}


def test_static_venues_are_complete(spark, sf001, tmp_path):
    tables = stored.store_static_venues(spark, sf001, str(tmp_path), sweeps=1)
    assert tables["static_unimputed"].count() == tables["static_venues"].count()
    gaps = tables["static_gaps"].toPandas()
    assert (gaps["share_before"] > 0).any() and (gaps["share_after"] == 0).all()


def test_merge_resumes_where_it_stopped(spark, sf001, tmp_path, monkeypatch):
    raw = spark.read.parquet(f"{sf001}/reviews.parquet")
    raw.repartition(4, "landed_at").write.parquet(str(tmp_path / "reviews.parquet"))
    store = str(tmp_path / "store")
    read = F.lit

    def stopping(value):
        if value == 2:
            raise RuntimeError("stopped for the test")
        return read(value)

    monkeypatch.setattr(feeds.F, "lit", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        feeds.merge_review_feed(spark, str(tmp_path), store, files_per_batch=1)
    monkeypatch.undo()
    assert 0 < spark.read.parquet(f"{store}/landed").count() < raw.count()
    merged, wanted = feeds.merge_review_feed(spark, str(tmp_path), store, files_per_batch=1), reviews.upsert_reviews(spark, sf001)
    assert merged.exceptAll(wanted).isEmpty() and wanted.exceptAll(merged).isEmpty()
    assert spark.read.parquet(f"{store}/landed").count() == raw.count()
