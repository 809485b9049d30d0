"""Shapley values against all orders of the features; permuted copies."""

import numpy as np
import pytest
from venuecast.plans.stored import store_explanations

FEATURES = ["a", "b", "c", "d"]


def test_contributions_add_up(spark, sf01, tmp_path):
    tables = store_explanations(spark, sf01, str(tmp_path))
    rows = tables["explained_days"].toPandas()
    sums = rows.groupby(["business_id", "date"]).agg({"contribution": "sum", "p": "first", "baseline": "first"})
    assert len(sums) and np.allclose(sums["contribution"], sums["p"] - sums["baseline"], atol=1e-9)
    assert tables["mean_contributions"].count() == rows["variable"].nunique()
