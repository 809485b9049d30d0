"""Yearly backtest against one separate fit per year."""

import datetime

import pytest
from pyspark.sql import functions as F

from venuecast.plans.backtest import BACKTEST_SCHEMA, backtest
from venuecast.plans.modelling import prediction_rows, score_days, store_satisfaction_model
from venuecast.sources.tables import materialize


def plain_auc(actual, p):
    pairs = [(a > b) + 0.5 * (a == b) for a, x in zip(p, actual, strict=True) if x for b, y in zip(p, actual, strict=True) if not y]
    return sum(pairs) / len(pairs) if pairs else None


def test_each_year_is_predicted_from_the_years_before(spark, sf01, tmp_path):
    days = materialize(prediction_rows(spark, sf01), str(tmp_path / "days"))
    found = {r.year: r for r in backtest(days).collect()}
    table = days.toPandas()
    rated = table[table["daily_avg_stars"].notna()]
    complete = rated.dropna()
    for year in sorted({d.year for d in rated["date"]}):
        first = datetime.date(year, 1, 1)
        means = rated[rated["date"] < first].groupby("business_id")["daily_avg_stars"].mean()
        test = complete[complete["date"].map(lambda d: d.year == year) & complete["business_id"].isin(means.index)]
        n_train = int((complete["date"] < first).sum())
        assert (year in found) == bool(n_train and len(test))
        if year in found:
            actual = test["daily_avg_stars"] >= test["business_id"].map(means) - 1e-9
            assert (found[year].n_train, found[year].n_test) == (n_train, len(test))
            assert found[year].share_actual == pytest.approx(actual.mean())
    year = max(found)
    model = store_satisfaction_model(days, f"{year}-01-01", str(tmp_path / "model"))
    scores = {(r.business_id, r.date): r.p for r in score_days(days.where(F.year("date") == year), model).collect()}
    p = [scores[key] for key in zip(test["business_id"], test["date"], strict=True)]
    assert found[year].mean_p == pytest.approx(sum(p) / len(p), abs=1e-6)
    assert found[year].auc == pytest.approx(plain_auc(list(actual), p), abs=1e-3)


def test_later_ratings_change_no_earlier_year(spark, sf001):
    days = prediction_rows(spark, sf001)
    last = days.where("daily_avg_stars is not null").agg(F.max(F.year("date"))).first()[0]
    other = days.withColumn("daily_avg_stars", F.when(F.year("date") == last, 6 - F.col("daily_avg_stars")).otherwise(F.col("daily_avg_stars")))
    one, two = ({r.year: r for r in backtest(d).collect()} for d in (days, other))
    assert one.keys() == two.keys()
    for year in one:
        assert one[year].mean_p == pytest.approx(two[year].mean_p, abs=1e-9)


def test_without_days(spark, sf001):
    none = backtest(prediction_rows(spark, sf001).where("false"))
    assert none.isEmpty() and none.schema == spark.createDataFrame([], BACKTEST_SCHEMA).schema
