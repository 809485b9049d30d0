"""Operators against plain Python that follows their definitions word by word."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from venuecast.llm.backoff_automaton import DISCOUNT, ORDER, score_texts
from venuecast.llm.syncmers import RUN, compare_with_edit

SCHEMA = "doc_id long, text string"
# Made-up texts with repeats, odd spacing, few words, none, and many.
TEXTS = ["the cat sat on the mat and the cat sat on the hat", "The  cat\tsat on a mat", None, "", "one", "hat",
         "on the mat the dog lay down and on the hat the cat sat", "the cat sat on the mat and the cat sat on the hat",
         " ".join(f"w{k * k % 11} the w{k % 7}" for k in range(4000)), "é 漢字 on the mat"]


def walk(counts: Counter, words: list[str], root) -> float:
    """Log10 probability of ``words``, by going from state to state."""
    state, total = (), 0.0
    for word in words:
        left, share, chance = state, 1.0, 0.0
        while left:
            if counts[left]:
                failure = DISCOUNT * counts[left]**-0.25
                chance += share * (1 - failure) * counts[*left, word] / counts[left]
                share *= failure
            left = left[1:]
        total += math.log10(chance + share * root(word))
        state = (*state, word)[1 - ORDER:]
    return total


def test_scores_equal_a_walk_through_the_states(spark):
    rows = list(enumerate(TEXTS))
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "</s>"] for k, t in rows}
    learned = [ws for k, ws in tokens.items() if k % 3 != 1]
    counts = Counter(tuple(ws[i:i + n]) for ws in learned for n in range(1, ORDER + 1) for i in range(len(ws) - n + 1))
    n_tokens, n_types = sum(map(len, learned)), sum(len(s) == 1 for s in counts)
    root = lambda word: (counts[(word,)] + 1) / (n_tokens + n_types + 1)
    found = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("doc_id") % 3 != 1)
    scores = {r.doc_id: r.score for r in found.collect()}
    assert scores.keys() == tokens.keys()
    for k, words in tokens.items():
        assert scores[k] == pytest.approx(walk(counts, words, root), rel=1e-9), TEXTS[k]


def test_anchors_are_runs_with_their_least_word_at_an_edge(spark):
    found = {r.doc_id: r for r in compare_with_edit(spark.createDataFrame(list(enumerate(TEXTS)), SCHEMA)).collect()}
    split = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in enumerate(TEXTS)}
    every = spark.createDataFrame([(w,) for w in sorted({w for ws in split.values() for w in ws})], "word string")
    value = {r.word: r.h for r in every.select("word", F.xxhash64("word").alias("h")).collect()}

    def anchors(fingerprint):
        return [(fingerprint[i:i + 8], int(fingerprint[i + 8:i + 16], 16)) for i in range(0, len(fingerprint), 16)]

    def alike(one, two):
        a, b = (Counter(h for h, _ in anchors(f)) for f in (one, two))
        return (a & b).total() / (a | b).total() if a or b else 1.0

    runs = {}
    for k, words in split.items():
        hashes = [value[w] for w in words]
        wanted = [i for i in range(len(words) - RUN + 1) if min(hashes[i:i + RUN]) in (hashes[i], hashes[i + RUN - 1])]
        own = anchors(found[k].fingerprint)
        assert [at for _, at in own] == (wanted if len(words) >= RUN else [0] * bool(words))
        for code, at in own:
            assert runs.setdefault(code, words[at:at + RUN]) == words[at:at + RUN]
        assert found[k].near_edited == pytest.approx(alike(found[k].fingerprint, found[k].edited_fingerprint))
        after = found[k - 1 if k else len(TEXTS) - 1]
        assert found[k].near_next == pytest.approx(alike(found[k].fingerprint, after.fingerprint))
