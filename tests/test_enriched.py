"""The enriched review table against the jobs that its columns come from."""

import pytest

from venuecast.plans import reviews, sentiment


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_columns_equal_their_own_jobs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = sentiment.enriched_reviews(spark, folder).toPandas().set_index("review_id").sort_index()
    for job in (reviews.clean_reviews, reviews.enrich_review_users, sentiment.hybrid_sentiment_index):
        wanted = job(spark, folder).toPandas().set_index("review_id").sort_index()
        assert list(found.index) == list(wanted.index)
        for c in wanted.columns:
            gone = wanted[c].isna()
            assert (found[c].isna() == gone).all(), c
            left, right = found[c][~gone], wanted[c][~gone]
            assert list(left) == (pytest.approx(list(right), abs=1e-9) if right.dtype.kind in "if" else list(right)), c
    if found["compound"].notna().all():
        assert found["sentiment_final"].mean() == pytest.approx(0, abs=1e-9)
