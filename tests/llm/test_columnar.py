"""Word hashing and grouping helpers against plain Python."""

import re

import numpy as np
import pyarrow as pa
import pytest

from venuecast.llm.columnar import ALPHANUMERIC, SPACED, shingles, whole_groups, word_chunks

TEXTS = ["The cat, the CAT", None, "", "  a\tb\x0bc ", "Straße 12-b", "x" * 5000, "é É é", "end", "end of"]


@pytest.mark.parametrize("limit", [1, 8, 1 << 20])
@pytest.mark.parametrize("inside, pattern", [
    (SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_match_regular_expression(limit, inside, pattern):
    names = {}
    for low, high, hashes, first in word_chunks(pa.array(TEXTS), inside, limit):
        for k, text in enumerate(TEXTS[low:high]):
            lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            own = hashes[first[k]:first[k + 1]]
            expected = re.findall(pattern, lowered)
            assert len(own) == len(expected)
            for word, code in zip(expected, own, strict=True):
                assert names.setdefault(word, code) == code
    assert len(set(names.values())) == len(names)


def test_shingles_are_distinct_and_short_texts_have_one():
    column = pa.array(["a b c a b c a", "a b", "b a", "", None, "a b c"])
    (_, _, hashes, first), = word_chunks(column, SPACED)
    sets, starts = shingles(hashes, first, 3)
    assert np.diff(starts).tolist() == [3, 1, 1, 0, 0, 1]
    parts = [set(sets[a:b].tolist()) for a, b in zip(starts[:-1], starts[1:], strict=True)]
    assert parts[5] < parts[0] and parts[1] != parts[2]


def test_whole_groups_never_cut_a_group():
    keys = [1, 1, 2, 3, 3, 3, 3, 4]
    batches = [pa.RecordBatch.from_pydict({"k": keys[i:i + 2]}) for i in range(0, 8, 2)]
    tables = [t["k"].to_pylist() for t in whole_groups(iter(batches), ["k"])]
    assert sum(tables, []) == keys
    assert not any(a[-1] == b[0] for a, b in zip(tables, tables[1:], strict=False))
