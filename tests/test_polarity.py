"""Compound polarity: sentences worked out by hand, and all reviews against the
rules applied one word after another."""

import math
import string
import time

import pytest
from oracle import duck

from venuecast.plans.sentiment import polarity_scores, review_compound_polarity, review_texts

# Invented word lists and sentences.
LISTS = [("good", 2.0, None, None), ("bad", -3.0, None, None), ("plain", 0.0, None, None),
         ("very", None, "booster", 0.3), ("bit", None, "booster", -0.2), ("not", None, "negation", -0.7)]
SENTENCES = {
    "good food": 2.0,
    "GOOD food": 2.733,
    "GOOD FOOD": 2.0,
    "very good": 2.3,
    "not very good": 2.3 * -0.7,
    "very not good": 2 * -0.7 - 0.3 * 0.95,
    "very nice and good": 2 + 0.3 * 0.9,
    "not at all so good": 2.0,
    "a bit bad.": -3 + 0.2,
    "good - but (bad)!": 2 * 0.5 - 3 * 1.5 - 0.292,
    "good!!!!!! but": 1.0 + 4 * 0.292,
    "plain!": 0.0,
    "not very": 0.0,
    "": 0.0,
}


def test_sentences_worked_out_by_hand(spark):
    rows = [*SENTENCES, None]
    texts = spark.createDataFrame([(str(k), t) for k, t in enumerate(rows)], "review_id string, text_clean string")
    lists = spark.createDataFrame([(w, v, None, k, x) for w, v, k, x in LISTS],
                                  "word string, valence double, domain double, kind string, weight double")
    got = {rows[int(r.review_id)]: r.compound for r in polarity_scores(texts, lists).collect()}
    assert got.pop(None) is None
    for text, s in SENTENCES.items():
        assert got[text] == pytest.approx(s / math.sqrt(s * s + 15)), text


def test_cost_of_a_long_text_grows_with_its_length(spark):
    # A made-up text of 60,000 listed words; comparing each with all others takes minutes.
    texts = spark.createDataFrame([("a", "very good " * 29_999 + "very good")], "review_id string, text_clean string")
    lists = spark.createDataFrame([("good", 0.0001, None, None, None), ("very", None, None, "booster", 0.0001)],
                                  "word string, valence double, domain double, kind string, weight double")
    begun = time.monotonic()
    [got] = polarity_scores(texts, lists).collect()
    assert time.monotonic() - begun < 60
    s = 0.0002 + 29_999 * (0.0002 + 0.9 * 0.0001)
    assert got.compound == pytest.approx(s / math.sqrt(s * s + 15))
    assert got.sent_afinn == pytest.approx(3.0)


def _one_by_one(text, valence, modifiers):
    words = [w.strip(string.punctuation) for w in text.split(" ")]
    low, mixed = [w.lower() for w in words], not all(w.isupper() for w in words)
    but, total = low.index("but") if "but" in low else None, 0.0
    for at, word in enumerate(low):
        if word not in valence:
            continue
        v = valence[word]
        v += math.copysign(0.733, v) if v and mixed and words[at].isupper() else 0
        for back in (1, 2, 3):
            near = low[at - back] if at >= back else None
            if near in modifiers and near not in valence:
                kind, weight = modifiers[near]
                v = v * weight if kind == "negation" else v + (v > 0) * weight * (1.05 - 0.05 * back if back > 1 else 1) - (v < 0) * weight * (
                    1.05 - 0.05 * back if back > 1 else 1)
        total += v * (1 if but is None or at == but else 0.5 if at < but else 1.5)
    total += math.copysign(0.292 * min(4, text.count("!")), total) if total else 0
    return total / math.sqrt(total * total + 15)


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_reviews_one_word_after_another(spark, request, folder):
    data = request.getfixturevalue(folder)
    terms = duck(data, "SELECT word, COALESCE(SUM(score), 0) AS v FROM lexicon_terms WHERE lexicon = 'valence' GROUP BY word")
    modifiers = {r.word: (r.kind, r.weight) for r in duck(data, "SELECT * FROM polarity_modifiers").itertuples()}
    valence = dict(zip(terms["word"], terms["v"], strict=True))
    texts = {r.review_id: r.text_clean for r in review_texts(spark, data).select("review_id", "text_clean").collect()}
    got = {r.review_id: r.compound for r in review_compound_polarity(spark, data).collect()}
    assert set(got) == set(texts)
    for key, text in texts.items():
        assert got[key] == (None if text is None else pytest.approx(_one_by_one(text, valence, modifiers), abs=1e-9)), text
