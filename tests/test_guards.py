"""Inputs on other file systems, null keys, large row ids and neighbours."""

import os
import subprocess
import sys

import numpy as np
import pytest

import venuecast
from venuecast.plans.daily import require_keys
from venuecast.plans.panel import engagement_profile
from venuecast.plans.reviews import enrich_review_users


def test_reviewers_are_found_by_uri(spark, sf01):
    plain = enrich_review_users(spark, sf01)
    by_uri = enrich_review_users(spark, "file://" + sf01)
    assert plain.exceptAll(by_uri).count() == 0 and by_uri.where("user_fans > 0").count() > 0


def test_null_key_fails_the_job(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2)], "business_id string, n int")
    with pytest.raises(Exception, match="null in key column business_id"):
        require_keys(rows, ["business_id"]).collect()
    assert require_keys(rows.limit(0), ["business_id"]).columns == ["business_id", "n"]
