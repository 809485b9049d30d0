"""Ranked search on small made-up texts, against brute force."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from venuecast.llm import hybrid_search
from venuecast.llm.hybrid_search import build_index, rank_texts, search_index
from venuecast.sources.tables import materialize

WORDS = [f"w{k}" for k in range(60)] + ["Äh", "漢字", "X9"]
SCHEMA = "doc_id long, text string"


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _brute_force(rows, queries, k):
    texts = [(key, Counter(_terms(text))) for key, text in rows]
    texts = [(key, terms, terms.total()) for key, terms in texts if terms]
    n, length = len(texts), sum(size for _, _, size in texts)
    holding = Counter(t for _, terms, _ in texts for t in terms)
    out = []
    for item, query in queries:
        scores = []
        for key, terms, size in texts:
            m = 75 + 25 * size * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * m))
                        for t in _terms(query) if t in terms)
            scores += [(-score, key)] * (score > 0)
        out += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("segment", [300, 3000, 1 << 22])
def test_ranking_equals_brute_force(spark, monkeypatch, segment):
    monkeypatch.setattr(hybrid_search, "SEGMENT_BYTES", segment)
    draw = random.Random(4)
    text = lambda n: " ".join(draw.choices(WORDS, weights=[1 / (1 + k) for k in range(len(WORDS))], k=n))
    rows = [(i, text(draw.choice([1, 5, 30, 200]))) for i in range(400)]
    rows += rows[:20] + [(1000 + i, rows[7][1]) for i in range(50)] + [(2000, None), (2001, ""), (2002, " .,! "), (2003, "w3 " * 50000)]
    queries = [(i, text(draw.choice([1, 4, 40]))) for i in range(30)] + [(90, None), (91, "unheard"), (92, "w3, W3; w40"), (92, "w1")]
    found = rank_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(queries, "item_id int, text string"), k=5)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _brute_force(rows, queries, 5)


def test_one_index_answers_several_query_sets(spark):
    rows = [(1, "red green"), (2, "green blue blue"), (None, "blue")]
    index = build_index(spark.createDataFrame(rows, SCHEMA)).persist()
    ask = lambda *texts: [r.key for r in search_index(
        index, spark.createDataFrame([("q", t) for t in texts], "name string, text string"), "name").orderBy("rank").collect()]
    assert ask("red") == [1] and ask("blue") == [2, None] and ask() == []


def test_files_of_the_index_hold_few_segments(spark, monkeypatch):
    monkeypatch.setattr(hybrid_search, "SEGMENT_BYTES", 10)
    stored = []
    monkeypatch.setattr(hybrid_search, "materialize", lambda *args: stored.append(materialize(*args)) or stored[-1])
    rows = spark.createDataFrame([(k, "red green") for k in range(50)], SCHEMA).coalesce(1)
    assert rank_texts(rows, spark.createDataFrame([(1, "red")], "item_id int, text string")).count() == 20
    sizes = [r["count"] for r in stored[0].groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 50 and max(sizes) <= hybrid_search.FILE_SEGMENTS


def test_search_in_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert rank_texts(none, spark.createDataFrame([(1, "red")], "item_id int, text string")).count() == 0
