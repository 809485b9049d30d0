"""Multiple imputation: choice of donors, fits, laws of the sets, pooling."""

import random

import numpy as np

from venuecast.operators import impute
from venuecast.operators.impute import fit_column, impute_pmm, impute_sets, nearest_donors
from venuecast.plans.imputation import STATIC_IMPUTED, pool_sets
from venuecast.plans.stored import store_completed_sets


def test_donors_are_among_the_closest():
    draw = np.random.default_rng(1)
    for n in (1, 2, 4, 7, 500):
        offered, wanted = draw.normal(size=n).round(1), draw.normal(size=300).round(1)
        got = nearest_donors(wanted, offered, 5, draw)
        away = np.abs(offered[None] - wanted[:, None])
        assert (away[np.arange(300), got] <= np.sort(away, axis=1)[:, min(5, n) - 1] + 1e-12).all()
    # Of equal ones, each can be a donor.
    assert set(nearest_donors(np.zeros(2000), np.r_[np.zeros(50), np.ones(50)], 5, draw)) == set(range(50))


def test_fit_equals_least_squares():
    draw = np.random.default_rng(2)
    x = draw.normal(size=(5000, 3)) * [1, 10, 0.1]
    x[:, 1] += 3 * x[:, 0] + 7
    own = np.column_stack([np.ones(len(x)), x])
    want, *_ = np.linalg.lstsq(own[:, [0, 1, 3]], x[:, 1], rcond=None)
    fits = [fit_column(own.T @ own, 1, draw) for _ in range(300)]
    assert np.allclose(fits[0][0][[0, 1, 3]], want, rtol=1e-2, atol=0.02) and fits[0][0][2] == 0
    error = 10 * np.sqrt(np.diag(np.linalg.inv(own[:, [0, 1, 3]].T @ own[:, [0, 1, 3]])))
    assert np.allclose(np.std([f[1][[0, 1, 3]] for f in fits], axis=0), error, rtol=0.2)


def _rows(n):
    """Made-up rows: b follows a, a quarter of b is missing where a is high."""
    draw = random.Random(3)
    rows = []
    for i in range(n):
        a = draw.gauss(0, 1)
        b = round(2 * a + draw.gauss(0, 0.5), 2)
        rows.append((f"k{i}", a, None if a > 0 and draw.random() < 0.5 else b, draw.choice([0, 1, None]), None, b))
    return rows


def test_sets_keep_their_laws(spark, monkeypatch):
    monkeypatch.setattr(impute, "BLOCK_ROWS", 700)
    rows = _rows(3000)
    frame = spark.createDataFrame(rows, "key string, a double, b double, c int, none int, truth double")
    cols = ["a", "b", "c", "none"]
    sets = impute_sets(frame, "key", cols, sets=3, sweeps=3).toPandas()
    assert len(sets) == 9000 and sets["none"].isna().all() and sets[["a", "b", "c"]].notna().all(axis=None)
    source = frame.toPandas().set_index("key")
    means = []
    for _, one in sets.groupby("set"):
        one = one.set_index("key").loc[source.index]
        seen = source["b"].notna()
        assert (one["b"][seen] == source["b"][seen]).all() and set(one["b"]) <= set(source["b"][seen])
        assert set(one["c"]) == {0, 1}
        means.append(one["b"].mean())
    # Observed rows alone are far off, since high values are missing more often.
    assert abs(source["b"].mean() - source["truth"].mean()) > 0.2
    assert abs(np.mean(means) - source["truth"].mean()) < 0.03 and len(set(means)) == 3
    alone = impute_pmm(frame, "key", cols, sweeps=3).toPandas().set_index("key")
    first = sets[sets["set"] == 1].set_index("key").loc[alone.index]
    assert (alone["b"] == first["b"]).all() and list(alone.columns) == ["a", "b", "c", "none", "truth"]


def test_nothing_to_impute(spark):
    frame = spark.createDataFrame([("a", 1.0, 2)], "key string, x double, y int")
    assert impute_pmm(frame, "key", ["x", "y"]).collect() == frame.collect()
    assert impute_pmm(frame.limit(0), "key", ["x"]).count() == 0


def test_values_reach_blocks_without_any(spark, monkeypatch):
    monkeypatch.setattr(impute, "BLOCK_ROWS", 5)
    frame = spark.createDataFrame([(i, float(i), 4 if i == 7 else None) for i in range(60)], "key long, x double, y int")
    assert {r.y for r in impute_pmm(frame, "key", ["x", "y"], sweeps=2).collect()} == {4}


def test_pooled_means(spark):
    before = spark.createDataFrame([(1, 2.0, 5, None), (2, None, 7, None), (3, 4.0, 9, None)], "key int, x double, y int, z int")
    sets = spark.createDataFrame([(s, k, x, y, None) for s, missing in ((1, 3.0), (2, 6.0), (3, 3.0))
                                  for k, x, y in ((1, 2.0, 5), (2, missing, 7), (3, 4.0, 9))],
                                 "set int, key int, x double, y int, z int")
    got = {r.variable: r for r in pool_sets(before, sets, ["x", "y", "z"]).collect()}
    means, within = [3.0, 4.0, 3.0], np.mean([1 / 3, 4 / 3, 1 / 3])
    assert np.allclose(got["x"][1:], [2, 1, 3, np.mean(means), within, np.var(means, ddof=1),
                                      np.sqrt(within + 4 / 3 * np.var(means, ddof=1))])
    assert got["y"][1:5] == (3, 0, 7.0, 7.0) and got["y"].between_var == 0
    assert got["z"][1:] == (0, 3, None, None, None, None, None)


def test_completed_sets_are_stored(spark, odd, tmp_path):
    tables = store_completed_sets(spark, odd, str(tmp_path), sets=2, sweeps=1)
    sets = tables["completed_sets"]
    assert sets.select("set").distinct().count() == 2 and sets.groupBy("business_id", "set").count().where("count > 1").count() == 0
    assert {r.variable for r in tables["pooled_means"].collect()} == set(STATIC_IMPUTED)
