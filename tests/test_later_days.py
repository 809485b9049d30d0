"""Scores of later days against a plain Newton fit of the same past days."""

import datetime

import numpy as np
from pyspark.sql import functions as F

from venuecast.plans.modelling import prediction_rows, score_days, score_later_days, store_satisfaction_model
from venuecast.plans.panel import ML_PREDICTORS, build_panel

CUTOFF = "2021-01-01"


def test_scores_equal_newton_fit(spark, sf01, tmp_path):
    days = prediction_rows(spark, sf01).cache()
    first = datetime.date.fromisoformat(CUTOFF)
    table = days.toPandas()
    past = table[(table.date < first) & table.daily_avg_stars.notna()]
    mean = past.groupby("business_id").daily_avg_stars.transform("mean")
    y = (past.daily_avg_stars >= mean - 1e-9).to_numpy(float)
    whole = past[ML_PREDICTORS].notna().all(axis=1).to_numpy()
    x, y = past.loc[whole, ML_PREDICTORS].to_numpy(float), y[whole]
    varies = x.std(axis=0) > 0
    centre, scale = x[:, varies].mean(axis=0), x[:, varies].std(axis=0)

    def design(rows):
        return np.column_stack([np.ones(len(rows)), (rows[:, varies] - centre) / scale])

    beta = np.zeros(1 + varies.sum())
    for _ in range(30):
        p = 1 / (1 + np.exp(-design(x) @ beta))
        beta += np.linalg.lstsq(design(x).T * (p * (1 - p)) @ design(x), design(x).T @ (y - p), rcond=None)[0]

    later = table[table.date >= first]
    expected = 1 / (1 + np.exp(-design(later[ML_PREDICTORS].to_numpy(float)) @ beta))
    expected = dict(zip(zip(later.business_id, later.date, strict=True), expected, strict=True))
    found = {(r.business_id, r.date): r.p for r in score_later_days(spark, sf01, model_path=str(tmp_path / "a")).collect()}
    assert found.keys() == expected.keys()
    assert len(found) == build_panel(spark, sf01).where(F.col("date") >= CUTOFF).count() > 0
    for key, p in found.items():
        assert np.isnan(expected[key]) if p is None else abs(p - expected[key]) < 1e-5


def test_no_past_days(spark, sf001, tmp_path):
    days = prediction_rows(spark, sf001)
    model = store_satisfaction_model(days, "1990-01-01", str(tmp_path / "model"))
    assert {r.p for r in score_days(days, model).collect()} <= {0.5, None}
