"""Language, toxicity, near duplicates, benchmark passages and licences on
small made-up rows, against brute force."""

import random
import re

import numpy as np
import pytest

from venuecast.llm import near_duplicates as nd
from venuecast.llm.benchmark_index import contamination, find_passages
from venuecast.llm.language_mixture import fit_languages, identify_languages
from venuecast.llm.license_diagonals import COVERAGE, NEIGHBOURS, NOTICES, find_licenses
from venuecast.llm.near_duplicates import near_duplicates
from venuecast.llm.star_components import components
from venuecast.llm.toxicity_chain import RIDGE, fit_chain, fit_logistic, predict_chain

SCHEMA = "doc_id long, text string"
# Invented sentences in two languages.
ENGLISH = "the river runs past the old mill and they walk home with the dog when it rains".split()
GERMAN = "der fluss zieht an der alten mühle vorbei und sie gehen mit dem hund heim wenn es regnet".split()


def _sentence(words, n, seed):
    return " ".join(random.Random(seed).choices(words, k=n))


def test_languages_and_mixtures(spark):
    rows = [(i, _sentence(ENGLISH, 40, i), "en") for i in range(20)] + [(i + 20, _sentence(GERMAN, 40, i), "de") for i in range(20)]
    model = fit_languages(spark.createDataFrame(rows + [(98, None, "en"), (99, "zzz", None)], "doc_id long, text string, lang string"))
    assert model.languages == ("de", "en")
    asked = [(1, _sentence(ENGLISH, 30, 99)), (2, _sentence(GERMAN, 30, 98)), (3, None), (4, ""), (5, "12 34 !"), (1, "x"), (8, "W."),
             (6, _sentence(ENGLISH, 60, 1) + " " + _sentence(GERMAN, 60, 2)), (7, _sentence(GERMAN, 30000, 3))]
    found = identify_languages(spark.createDataFrame(asked, "doc_id long, text string").selectExpr("*", "9 as score"), model).collect()
    got = [(r.lang_pred, round(r.score, 2)) for r in found]
    assert got[:2] == [("en", 1.0), ("de", 1.0)] and got[2:5] == [("und", 0.0)] * 3 and got[8] == ("de", 1.0)
    assert got[5][0] in ("de", "en") and got[6][0] in ("de", "en")
    assert set(found[7].lang_mix) == {"de", "en"} and 0.3 < found[7].score < 0.7
    empty = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_languages(spark.createDataFrame(asked, SCHEMA), empty).collect()} == {"und"}


def test_toxicity_chain_on_held_out_rows(spark):
    # Made-up texts; two invented words stand for insults, a third for rudeness.
    def row(i):
        toxic = i % 5 == 0
        words = _sentence(ENGLISH, 30, i).split()
        if toxic:
            words[i % 30] = ("zorkish", "blemmo")[i % 2]
        if toxic or i % 7 == 0:
            words[(i + 3) % 30] = "grumf"
        return i, " ".join(words), int(toxic or i % 7 == 0), int(toxic)

    schema = "doc_id long, text string, rude int, toxic int"
    chain = fit_chain(spark.createDataFrame([row(i) for i in range(600)] + [(-1, None, 1, 1), (-2, "x", None, 1)], schema), ["rude", "toxic"])
    asked = [row(i) for i in range(1000, 1300)]
    found = {r.doc_id: r for r in predict_chain(spark.createDataFrame([*asked, (0, None, 0, 0), (0, "", 0, 0)], schema), chain).collect()}
    assert np.mean([found[i].is_toxic == bool(t) for i, _, _, t in asked]) > 0.97
    assert np.mean([found[i].is_rude == bool(r) for i, _, r, _ in asked]) > 0.97
    assert not found[0].is_toxic
    none = fit_chain(spark.createDataFrame([], schema), ["rude", "toxic"])
    assert not any(r.is_toxic for r in predict_chain(spark.createDataFrame(asked, schema), none).collect())


def test_logistic_fit_reaches_the_minimum_on_separated_rows():
    y = np.arange(150) % 10 == 0
    for copies in (1, 2, 8):
        x = np.repeat(y[:, None], copies, axis=1).astype(np.float32)
        w = fit_logistic(x, y.astype(float))
        p = 1 / (1 + np.exp(-(x @ w[:-1] + w[-1])))
        assert np.abs(x.T @ (y - p) - RIDGE * w[:-1]).max() < 1e-2 and abs((y - p).sum()) < 1e-2
        assert p[y].min() > 0.5 > p[~y].max()


def test_components_match_union_find(spark):
    draw = random.Random(4)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(1000, 1030)] + [(5, 5), (None, 3)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and a != b:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    linked = {x for a, b in edges if a is not None and a != b for x in (a, b)}
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted((x, find(x)) for x in linked)


def _brute_force(rows, width, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            for j in range(i):
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    return {rows[i][0]: (len(sets[i]), rows[label[i]][0]) for i in range(len(rows))}


@pytest.mark.parametrize("block", [nd.BLOCK_SHINGLES, 300])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
    draw = random.Random(8)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "one two")]
    for family in range(12):
        base = draw.choices(vocabulary, k=60)
        for copy in range(10):
            words = list(base)
            for _ in range(copy % 4):
                words[draw.randrange(60)] = draw.choice(vocabulary)
            rows.append((len(rows), " ".join(words)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(
        spark.createDataFrame([*rows, (None, "no key")], SCHEMA), width=3, percent=85).collect()}
    assert got == _brute_force(rows, 3, 85)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_benchmark_passages_match_brute_force(spark):
    draw = random.Random(2)
    vocabulary = ["the", "of", *[f"t{k}" for k in range(30)]]
    items = [(k, " ".join(draw.choices(vocabulary, k=n))) for k, n in enumerate([4, 12, 12, 30, 0, 1])] + [(9, None)]
    rows = []
    for i in range(60):
        words = draw.choices(vocabulary, k=draw.randrange(50))
        if i % 3 == 0:
            passage = (items[draw.randrange(4)][1] or "").split()
            words[5:5] = passage[:draw.choice([9, 10, 30])]
        rows.append((i, "; ".join(words)))
    rows += [(97, None), (98, ""), (0, rows[0][1])]
    expected = {}
    for i, text in rows:
        words, hit, found = re.findall(r"\w+", text or ""), set(), set()
        for item, wording in items:
            asked = re.findall(r"\w+", wording or "")
            for k in range(max(1, len(asked) - 9) if asked else 0):
                window = asked[k:k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        expected[i] = (len(words), len(hit), sorted(found))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(spark.createDataFrame(rows, SCHEMA), bench).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected
    none = contamination(spark.createDataFrame(rows, SCHEMA), bench.limit(0)).collect()
    assert len(none) == len(rows) and not any(r.contaminated for r in none)


def test_proximity_allows_displaced_words(spark):
    docs = spark.createDataFrame([(1, "a b x c d"), (2, "a b x y z q r s c d"), (3, "a b c d")], SCHEMA)
    item = spark.createDataFrame([(7, "a b c d")], "item_id long, text string")
    exact = find_passages(docs, item, width=4)[1].collect()
    near = find_passages(docs, item, width=4, slack=2)[1].collect()
    assert {r.key for r in exact} == {3} and {r.key for r in near} == {1, 3}
    assert [(r.first_word, r.last_word) for r in near if r.key == 1] == [(0, 4)]


def test_license_phrases_and_notices(spark):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this nice software and "
             "associated documentation files (the Software), to deal in the Software without restriction")
    rows = [(1, "Released under the MIT License. mit-license"), (2, grant), (3, None), (4, ""), (5, "Apache License, Version 2.0; CC BY-NC 4.0"),
            (6, "mit"), (7, "permission is granted to copy this free software"), (1, "Released under the MIT License. mit-license"),
            (8, "of the " * 20000 + "MIT license"), (9, "of the " * 20000 + "under the MIT license")]
    got = sorted(find_licenses(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.doc_id)
    assert [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got] == [
        (1, 7, 1, 1, 1, "mit", "mit"), (1, 7, 1, 1, 1, "mit", "mit"), (2, 30, 0, None, None, "", "mit"),
        (3, 0, 0, None, None, "", ""), (4, 0, 0, None, None, "", ""), (5, 10, 2, 0, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc"),
        (6, 1, 0, None, None, "", ""), (7, 8, 0, None, None, "", ""), (8, 40002, 0, None, None, "", "mit"),
        (9, 40004, 1, 40000, 40000, "mit", "mit")]
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_licences_and_drifting_notices(spark):
    whole = {text: label for text, label in NOTICES.items() if len(text.split()) > 100}
    grant = next(text for text in NOTICES if text.startswith("permission is hereby"))
    # Made-up words, one for each of 90 places.
    long = " ".join(f"term{k}" for k in range(90))
    rows = [*enumerate(whole), (10, grant + " without restriction" * 6), (11, long)]
    got = {r.doc_id: r.labels.split(",") for r in find_licenses(spark.createDataFrame(rows, SCHEMA), notices=NOTICES | {long: "own"}).collect()}
    assert all(label in got[k] for k, label in enumerate(whole.values())) and len(whole) == 2
    assert got[10] == ["mit"] and got[11] == ["own"]


def test_notices_equal_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(12)]
    notices = {" ".join(draw.choices(words, k=n)): f"n{n}" for n in (3, 8, 20, 70)}

    def labels(text):
        pairs = list(zip(text.split(), text.split()[1:]))
        for notice, label in notices.items():
            asked = list(zip(notice.split(), notice.split()[1:]))
            lines = {}
            for at, pair in enumerate(pairs):
                for place in (p for p, other in enumerate(asked) if other == pair):
                    lines.setdefault(at - place, set()).add(place)
            reach = max(NEIGHBOURS, len(asked) // 5)
            if any(len(set().union(*(lines.get(d + k, ()) for k in range(reach + 1)))) >= COVERAGE * len(asked) for d in lines):
                yield label

    def altered(notice):
        return " ".join(w for word in notice.split() for w in draw.choices([[word], [], [word, "new"]], [12, 1, 1])[0])

    rows = [(i, " ".join([altered(draw.choice([*notices])), *draw.choices(words, k=draw.choice([0, 30])), altered(draw.choice([*notices]))]))
            for i in range(200)]
    got = {r.doc_id: r.labels for r in find_licenses(spark.createDataFrame(rows, SCHEMA), phrases={}, notices=notices).collect()}
    assert got == {i: ",".join(sorted(labels(text))) for i, text in rows}
