"""Operators without reference SQL, checked against brute-force versions,
closed forms or exact round trips on small frames built here."""

import math
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from venuecast.functions.distributions import t_quantile, t_two_sided_p
from venuecast.operators.impute import impute_pmm
from venuecast.operators.logit import fit_logits, stepwise_aic
from venuecast.operators.topk import top_k_per_group
from venuecast.plans.sentiment import simple_ols, welch_test


def test_t_distribution_against_tables():
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.0733880, abs=1e-6)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert t_quantile(0.975, 10) == pytest.approx(2.228139, abs=1e-5)
    assert t_quantile(0.975, 1e6) == pytest.approx(1.959966, abs=1e-4)


def _newton_logit(x, y):
    b = np.zeros(x.shape[1])
    for _ in range(100):
        mu = 1 / (1 + np.exp(-x @ b))
        h = x.T @ ((mu * (1 - mu))[:, None] * x)
        b = b + np.linalg.solve(h, x.T @ (y - mu))
    mu = 1 / (1 + np.exp(-x @ b))
    ll = float(np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu)))
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ ((mu * (1 - mu))[:, None] * x))))
    return b, se, ll


def _logit_frame(spark, n=600, seed=5):
    rng = np.random.default_rng(seed)
    a, b, c = rng.normal(size=n), rng.normal(size=n), rng.integers(0, 2, size=n)
    eta = 0.3 + 1.2 * a - 0.7 * c
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-eta))).astype(int)
    pdf = pd.DataFrame({"y": y, "a": a, "b": b, "c": c.astype(float),
                        "a2": 2 * a, "k": np.ones(n)})
    return spark.createDataFrame(pdf).repartition(4), pdf


def test_logit_matches_newton(spark):
    df, pdf = _logit_frame(spark)
    fit = fit_logits(df, "y", ["a", "b", "c"], [["a", "b", "c"]])[0]
    x = np.column_stack([np.ones(len(pdf)), pdf[["a", "b", "c"]].to_numpy()])
    b, se, ll = _newton_logit(x, pdf["y"].to_numpy().astype(float))
    assert np.allclose(fit["beta"], b, atol=1e-6)
    assert np.allclose(fit["se"], se, atol=1e-6)
    assert fit["aic"] == pytest.approx(2 * 4 - 2 * ll, abs=1e-6)


def test_logit_aliases_constant_and_collinear_terms(spark):
    df, _ = _logit_frame(spark)
    fit = fit_logits(df, "y", ["a", "k", "a2", "c"], [["a", "k", "a2", "c"]])[0]
    beta = dict(zip(fit["terms"], fit["beta"]))
    assert beta["k"] is None and beta["a2"] is None
    assert beta["a"] is not None and fit["k"] == 3


def test_stepwise_drops_noise_term(spark):
    df, pdf = _logit_frame(spark)
    best = stepwise_aic(df, "y", ["a", "b", "c"])
    # Brute force over every subset.
    y = pdf["y"].to_numpy().astype(float)
    scores = {}
    for subset in [[], ["a"], ["b"], ["c"], ["a", "b"], ["a", "c"], ["b", "c"], ["a", "b", "c"]]:
        x = np.column_stack([np.ones(len(pdf))] + [pdf[s].to_numpy() for s in subset])
        _, _, ll = _newton_logit(x, y)
        scores[tuple(subset)] = 2 * (len(subset) + 1) - 2 * ll
    assert best["aic"] == pytest.approx(min(scores.values()), abs=1e-6)


def test_welch_and_ols_closed_form(spark):
    rng = random.Random(3)
    rows = [(1, rng.gauss(1.0, 2.0)) for _ in range(40)] + [(0, rng.gauss(0.0, 1.0)) for _ in range(25)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = welch_test(df, "g", "x").first()
    a = np.array([v for g, v in rows if g == 1])
    b = np.array([v for g, v in rows if g == 0])
    se2 = a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(se2)
    dof = se2 ** 2 / ((a.var(ddof=1) / len(a)) ** 2 / (len(a) - 1) + (b.var(ddof=1) / len(b)) ** 2 / (len(b) - 1))
    assert got["t"] == pytest.approx(t) and got["df"] == pytest.approx(dof)
    assert got["p_value"] == pytest.approx(t_two_sided_p(t, dof))
    half = t_quantile(0.975, dof) * math.sqrt(se2)
    assert got["ci_low"] == pytest.approx(a.mean() - b.mean() - half)
    assert got["note"] is None
    degenerate = welch_test(spark.createDataFrame([(1, 1.0), (0, 2.0), (0, 3.0)], "g int, x double"),
                            "g", "x").first()
    assert degenerate["note"] == "degenerate" and degenerate["t"] is None

    pts = [(float(i), 2.0 + 0.5 * i + rng.gauss(0, 1)) for i in range(30)]
    ols = {r["term"]: r for r in simple_ols(spark.createDataFrame(pts, "x double, y double"), "y", "x").collect()}
    x = np.column_stack([np.ones(30), [p[0] for p in pts]])
    yv = np.array([p[1] for p in pts])
    beta, rss, *_ = np.linalg.lstsq(x, yv, rcond=None)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss[0] / 28)
    assert ols["x"]["estimate"] == pytest.approx(beta[1]) and ols["x"]["std_error"] == pytest.approx(se[1])
    assert ols["(Intercept)"]["std_error"] == pytest.approx(se[0])


def test_top_k_per_group_matches_pandas(spark):
    rng = random.Random(11)
    # A hot group holds most rows, with many ties in n.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 3)}", f"w{i:04d}", rng.randint(0, 9))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, bigram string, n int")
    got = top_k_per_group(df, ["grp"], [F.col("n").desc()], 7, ["bigram"], salt_buckets=8).toPandas()
    pdf = pd.DataFrame(rows, columns=["grp", "bigram", "n"])
    want = pdf.sort_values(["grp", "n", "bigram"], ascending=[True, False, True]).groupby("grp").head(7)
    assert sorted(zip(got["grp"], got["bigram"])) == sorted(zip(want["grp"], want["bigram"]))
    assert sorted(got["rank"].unique().tolist()) == list(range(1, 8))


def test_impute_pmm_laws(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        a = rng.choice([0, 1, None])
        b = rng.choice([1.0, 2.0, 3.0, 4.0, None])
        c = rng.choice([0, 1, 1, None])
        rows.append((f"id{i}", a, b, c))
    df = spark.createDataFrame(rows, "key string, a int, b double, c int")
    out = impute_pmm(df, "key", ["a", "b", "c"], sweeps=3, seed=123).toPandas().set_index("key")
    src = pd.DataFrame(rows, columns=["key", "a", "b", "c"]).set_index("key")
    for col in ["a", "b", "c"]:
        assert out[col].notna().all()
        observed = src[col].dropna()
        assert (out.loc[observed.index, col].astype(float) == observed.astype(float)).all()
        assert set(out[col].astype(float)) <= set(observed.astype(float))
    assert len(out) == len(src)


def test_approx_overview_within_promise(spark, sf01):
    from venuecast.functions.dates import parse_day
    from venuecast.plans.text import approx_panel_overview
    from venuecast.sources.tables import read_table
    got = {r["year"]: r for r in approx_panel_overview(spark, sf01).collect()}
    r = read_table(spark, sf01, "reviews").withColumn("d", parse_day("date")).filter("d IS NOT NULL")
    exact = r.groupBy(F.year("d").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("business_id").alias("v"),
        F.countDistinct("user_id").alias("u")).collect()
    assert len(exact) == len(got)
    for e in exact:
        g = got[e["year"]]
        assert g["n_rows"] == e["n"]
        assert abs(g["approx_venues"] - e["v"]) <= 0.05 * e["v"]
        assert abs(g["approx_reviewers"] - e["u"]) <= 0.05 * e["u"]


def test_stream_resumes_without_double_counting(spark, sf01, tmp_path):
    from oracle import assert_same

    from venuecast.streaming import feeds
    work = str(tmp_path / "stream")
    first = feeds.stream_daily_review_counts(spark, sf01, work).collect()
    # Running again with the same folder resumes after the last batch and
    # lands nothing twice.
    again = feeds.stream_daily_review_counts(spark, sf01, work)
    assert sorted(again.collect()) == sorted(first)
    assert_same(again, sf01, feeds.STREAM_DAILY_REVIEW_COUNTS_SQL)
    assert os.path.isdir(os.path.join(work, "checkpoint"))


def test_review_facts_equal_full_deduplication(spark, odd, sf01):
    from venuecast.plans.reviews import clean_review_rows, restaurant_reviews, review_facts
    cols = ["review_id", "user_id", "business_id", "stars", "date", "useful", "funny", "cool"]
    for d in (odd, sf01):
        raw = restaurant_reviews(spark, d)
        narrow = review_facts(raw).select(*cols)
        full = clean_review_rows(raw).select(*cols)
        assert narrow.count() == full.count()
        assert narrow.exceptAll(full).count() == 0 and full.exceptAll(narrow).count() == 0
