"""Local trends against a direct weighted fit over all rows."""

import numpy as np
import pytest

from venuecast.operators.local_trend import local_trends
from venuecast.plans.modelling import TARGET, modelling_rows, satisfaction_trends


def direct_trend(x: np.ndarray, y: np.ndarray, x0: float) -> float:
    """Local quadratic at ``x0``, by its definition."""
    d = np.abs(x - x0)
    kinds = np.abs(np.unique(x) - x0)
    usual = np.sort(d)[int(0.75 * len(x)) - 1]
    wide = [h for h in np.unique(d) if h >= usual and (kinds < h).sum() >= 3]
    if not wide:
        return np.nan
    u = (x - x0) / wide[0]
    root = np.sqrt(np.clip(1 - np.abs(u)**3, 0, None)**3)
    design = np.column_stack([np.ones(len(x)), u, u * u])
    return np.linalg.lstsq(design * root[:, None], y * root, rcond=1e-14)[0][0]


def test_trends_equal_direct_fits(spark):
    draw = np.random.default_rng(5)
    n = 600
    columns = {"smooth": draw.normal(size=n), "counts": draw.poisson(0.7, n).astype(float),
               "three": draw.integers(0, 3, n).astype(float), "two": draw.integers(0, 2, n).astype(float),
               "mostly_zero": np.where(np.arange(n) < 580, 0.0, np.arange(n) % 7 * 1.5)}
    y = (draw.random(n) < 1 / (1 + np.exp(-columns["smooth"]**2 + 1))).astype(float)
    rows = [(*map(float, r),) for r in zip(y, *columns.values(), strict=True)]
    frame = spark.createDataFrame([*rows, (None, 99.0, 99.0, 99.0, 99.0, 99.0), (1.0, *[float("inf")] * 5), (0.0, *[float("nan")] * 5)], ", ".join(f"{c} double" for c in ["y", *columns]))
    found = local_trends(frame.repartition(5), "y", list(columns), points=11)
    assert set(found["variable"]) == set(columns) - {"two"}
    for r in found.itertuples():
        assert r.trend == pytest.approx(direct_trend(columns[r.variable], y, r.x), abs=1e-6, nan_ok=True), r
    assert found[found["variable"] == "three"]["trend"].isna().any()


def test_no_rows(spark):
    assert local_trends(spark.createDataFrame([], "y int, x double"), "y", ["x"]).empty


def test_satisfaction_trends_of_the_modelling_table(spark, sf01):
    table = modelling_rows(spark, sf01).toPandas().astype(float)
    found = satisfaction_trends(spark, sf01).toPandas()
    assert set(found["variable"]) == {c for c in table.columns if c != TARGET and table[c].nunique() > 2}
    assert (found.groupby("variable").size() == 80).all()
    for r in found[found["point"] % 9 == 1].itertuples():
        assert r.p_trend == pytest.approx(direct_trend(table[r.variable].to_numpy(), table[TARGET].to_numpy(), r.x), abs=1e-6, nan_ok=True), r
    assert found["p_logit"].between(0, 1).all()
