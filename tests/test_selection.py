"""Selection by rank: percentiles equal to numpy, samples of an exact size."""

from collections import Counter

import numpy as np
import pytest

from venuecast.operators import selection
from venuecast.operators.selection import mark_sample, percentiles, random_split, sample_groups, sample_rows
from venuecast.plans.checkins import clean_checkins_daily, venue_history_sample
from venuecast.plans.modelling import TARGET
from venuecast.plans.stored import store_stepwise_holdout


@pytest.mark.parametrize("cells", [2, 4096])
def test_percentiles_equal_numpy(spark, monkeypatch, cells):
    monkeypatch.setattr(selection, "CELLS", cells)
    draw = np.random.default_rng(1)
    groups = {"even": draw.normal(size=500), "tied": draw.integers(0, 3, 300) * 1.0, "one": np.array([7.0]),
              "wide": np.r_[draw.normal(size=99), 1e12, -1e-9], None: np.full(20, 2.5)}
    rows = [(g, float(x)) for g, values in groups.items() for x in values] + [("even", None), ("even", float("nan")), ("none", None)]
    probs = [0.0, 0.1, 0.5, 0.99, 1.0]
    got = percentiles(spark.createDataFrame(rows, "g string, x double"), ["g"], "x", probs, list("abcde")).collect()
    assert {r.g for r in got} == set(groups)
    for r in got:
        assert np.allclose(r[1:], np.quantile(groups[r.g], probs), rtol=1e-12)


def test_samples_have_their_exact_size(spark):
    frame = spark.range(1090).selectExpr("id", "id % 9 as venue")
    split = {r.id: r.split for r in random_split(frame, ["id"], 0.7, 5).collect()}
    assert Counter(split.values()) == {"train": 763, "test": 327}
    again = random_split(frame.repartition(7), ["id"], 0.7, 5).collect()
    assert {r.id: r.split for r in again} == split
    assert sample_rows(frame, ["id"], 100, 1).count() == 100 and sample_rows(frame, ["id"], 5000, 1).count() == 1090
    # Rows with equal keys have equal draws; still no row more is taken.
    assert Counter(r.hit for r in mark_sample(frame, ["venue"], lambda n: 500, 2, "hit").collect()) == {True: 500, False: 590}
    some = sample_groups(frame, "venue", 4, 3).groupBy("venue").count().collect()
    assert len(some) == 4 and all(r["count"] == frame.where(f"venue = {r.venue}").count() for r in some)
    assert sample_rows(frame.limit(0), ["id"], 3, 1).count() == 0


def test_sampled_venues_keep_all_days(spark, odd):
    days = clean_checkins_daily(spark, odd).select("business_id", "checkin_date", "checkins")
    got = venue_history_sample(spark, odd)
    drawn = got.select("business_id").distinct()
    assert drawn.count() == min(6, days.select("business_id").distinct().count())
    assert days.join(drawn, "business_id", "left_semi").exceptAll(got).count() == 0


def test_selected_model_scores_held_out_rows(spark, sf01, tmp_path):
    tables = store_stepwise_holdout(spark, sf01, str(tmp_path))
    rows = tables["stepwise_holdout"].toPandas()
    train = rows[rows["split"] == "train"]
    assert len(train) == len(rows) * 7 // 10 and train["p"].mean() == pytest.approx(train[TARGET].mean(), abs=1e-6)
    assert tables["stepwise_holdout_auc"].first()["auc"] > 0.5
    assert tables["selected_correlations"].count() > 0
