"""A refreshed feature store against a full rebuild."""

import pytest
from pyspark.sql import functions as F

from venuecast.plans import refresh
from venuecast.plans.checkins import clean_checkins_daily
from venuecast.plans.daily import build_daily_features, daily_features
from venuecast.plans.reviews import restaurant_reviews


def as_dict(frame):
    return {(r.business_id, r.date): r.asDict() for r in frame.collect()}


def assert_same_rows(found, wanted):
    assert found.keys() == wanted.keys()
    for key, row in wanted.items():
        assert {c: found[key][c] for c in row} == pytest.approx(row, abs=1e-9, nan_ok=True), key


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_refreshed_store_equals_rebuild(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    raw = restaurant_reviews(spark, folder)
    cutoff = raw.select(F.percentile_approx(F.col("landed_at").cast("long"), 0.8)).first()[0]
    cutoff = spark.range(1).select(F.date_format(F.timestamp_seconds(F.lit(cutoff)), "yyyy-MM-dd HH:mm:ss")).first()[0]
    found = as_dict(refresh.refresh_daily_features(spark, folder, cutoff=cutoff, store_dir=str(tmp_path / "store")))
    assert_same_rows(found, as_dict(build_daily_features(spark, folder)))
    early = F.coalesce(F.col("landed_at") < F.lit(cutoff).cast("timestamp"), F.lit(True))
    before = as_dict(daily_features(raw.where(early), clean_checkins_daily(spark, folder)))
    for key, row in found.items():
        old = before.get(key)
        same = old is not None and all(
            row[c] == old[c] or None not in (row[c], old[c]) and c not in refresh.KEYS and abs(row[c] - old[c]) < 1e-9 for c in old)
        assert row["refreshed"] == (not same), key
    assert {r["refreshed"] for r in found.values()} == {True, False}


def deliveries(spark, rows):
    return spark.createDataFrame(
        [(r, "u", v, stars, day, "text", 0, 0, 0, landed) for r, v, stars, day, landed in rows],
        "review_id string, user_id string, business_id string, stars double, date string, text string, "
        "useful int, funny int, cool int, landed_at int").withColumn("landed_at", F.timestamp_seconds("landed_at"))


def test_moved_reviews_and_untouched_venues(spark, tmp_path):
    store = str(tmp_path / "store")
    known = deliveries(spark, [("a", "left", 3.0, "2020-01-01", 1), ("b", "stays", 4.0, "2020-01-02", 1),
                               ("c", "grows", 5.0, "2020-01-03", 1)])
    checkins = spark.createDataFrame([], "business_id string, checkin_date date, checkins int")
    refresh.add_version(store, daily_features(known, checkins), known.select("business_id").distinct())
    batches = [deliveries(spark, [("a", "grows", 2.0, "2020-01-01", 2)]), deliveries(spark, [("d", "new", 1.0, "2020-01-05", 3)])]
    for batch in batches:
        found = as_dict(refresh.refresh_features(store, known, batch, checkins))
        known = known.unionByName(batch)
    assert_same_rows(found, as_dict(daily_features(known, checkins)))
    assert {v for v, _ in found} == {"stays", "grows", "new"}
    written = spark.read.parquet(f"{store}/features").where("business_id = 'stays'").select("version").collect()
    assert [r.version for r in written] == [0]


def test_a_broken_refresh_counts_for_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    known = deliveries(spark, [("a", "one", 3.0, "2020-01-01", 1)])
    checkins = spark.createDataFrame([], "business_id string, checkin_date date, checkins int")
    features = daily_features(known, checkins)
    refresh.add_version(store, features, known.select("business_id"))
    features.withColumn("daily_avg_stars", F.lit(9.0)).write.parquet(f"{store}/features/version=1")
    assert_same_rows(as_dict(refresh.current_features(spark, store)), as_dict(features))
    assert refresh.add_version(store, features, known.select("business_id")) == 2
    assert_same_rows(as_dict(refresh.current_features(spark, store)), as_dict(features))
