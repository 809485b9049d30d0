"""Largest inner products and vector codes on small made-up vectors, against
brute force."""

import numpy as np
from pyspark.sql import functions as F

from venuecast.llm.ball_kmeans import fit_codes, nearest_entries
from venuecast.llm.norm_buckets import largest_products

SCHEMA = "vec_id long, embedding array<float>, score int"


def _whole(vector, scale):
    return [int(np.floor(scale * float(x))) for x in vector]


def _is_usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def _odd_vectors(n, seed):
    """Made-up vectors: directions in bundles, lengths from 0 to 20, repeated
    rows, and rows that can't take part."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(5, 8))
    vectors = centres[draw.integers(0, 5, n)] + 0.02 * draw.normal(size=(n, 8))
    vectors *= draw.choice([0.0, 0.5, 1.0, 5.0], n)[:, None]
    rows = [(i, np.float32(v).tolist()) for i, v in enumerate(vectors)]
    rows += rows[:30] + [(n + i, rows[0][1]) for i in range(60)]
    return [*rows, (2 * n, None), (2 * n + 20, [None] * 8), (2 * n + 40, [float("nan")] * 8),
            (2 * n + 60, [float("inf")] * 8), (2 * n + 80, []), (2 * n + 100, [1.0]), (None, rows[3][1])]


def test_largest_products_equal_brute_force(spark):
    rows = _odd_vectors(600, 1)
    frame = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3)
    got = largest_products(frame, F.col("vec_id") % 20 == 0, k=7).collect()
    whole = [(i, _whole(v, 64) + [0] * (8 - len(v))) for i, v in rows if _is_usable(v)]
    matrix = np.array([v for _, v in whole])
    want = []
    for at, (i, v) in enumerate(whole):
        if i is not None and i % 20 == 0:
            scores = matrix @ np.array(v)
            others = sorted((-int(scores[j]), -1 if whole[j][0] is None else whole[j][0]) for j in range(len(whole)) if j != at)
            want += [(i, r + 1, None if k < 0 else k, -s) for r, (s, k) in enumerate(others[:7])]
    plain = lambda rows: sorted(rows, key=str)
    assert plain(tuple(r) for r in got) == plain(want)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], 0), (1, [3.0e9, 1.0], 0)], SCHEMA)
    assert [(r.query, r.rank, r.key) for r in largest_products(few, F.lit(True)).orderBy("query").collect()] == [(0, 1, 1), (1, 1, 0)]
    assert largest_products(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_balls_find_the_nearest_entry():
    draw = np.random.default_rng(2)
    parts, entries = draw.integers(-9, 9, (3000, 3)), draw.integers(-9, 9, (16, 3))
    entries[5] = entries[2]
    want = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    for homes in (np.zeros(3000, np.int64), draw.integers(0, 16, 3000), want.argmin(axis=1)):
        nearest, error = nearest_entries(parts, entries, homes)
        assert (nearest == want.argmin(axis=1)).all() and (error == want.min(axis=1)).all()


def _plain_kmeans(rows, scale, parts, entries, rounds):
    """Whole-number k-means on each part, one distance after another."""
    rows = sorted(((-1 if i is None else i, _whole(v, scale)) for i, v in rows if _is_usable(v)), key=lambda r: (r[0], r[1]))
    width = -(-max(len(v) for _, v in rows) // parts)
    vectors = [v + [0] * (parts * width - len(v)) for _, v in rows]
    codes, errors, books = [[] for _ in rows], [0] * len(rows), []
    for p in range(parts):
        cut = [v[p * width:(p + 1) * width] for v in vectors]
        book = cut[:entries]
        for done in range(rounds + 1):
            found = [min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(book)) for x in cut]
            if done < rounds:
                for k in range(len(book)):
                    own = [x for x, (_, n) in zip(cut, found, strict=True) if n == k]
                    book[k] = [sum(c) // len(own) for c in zip(*own, strict=True)] if own else book[k]
        books.append(book)
        for at, (error, k) in enumerate(found):
            codes[at].append(k)
            errors[at] += error
    return sorted((i, bytes(c), e) for (i, _), c, e in zip(rows, codes, errors, strict=True)), books


def test_codes_equal_plain_kmeans(spark):
    rows = [(i, v) for i, v in _odd_vectors(300, 3) if v != []]
    frame = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA).repartition(3)
    coded, books = fit_codes(frame, parts=3, entries=6, rounds=3, scale=100)
    want, plain = _plain_kmeans(rows, 100, 3, 6, 3)
    assert books.tolist() == plain
    got = [(-1 if r.vec_id is None else r.vec_id, bytes(r.code), r.error) for r in coded.collect()]
    assert sorted(got) == want and coded.columns == ["vec_id", "score", "code", "error"]


def test_codes_of_few_or_no_vectors(spark):
    coded, books = fit_codes(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 0), (2, None, 0)], SCHEMA), parts=2)
    assert [(r.vec_id, bytes(r.code), r.error) for r in coded.collect()] == [(1, b"\0\0", 0)]
    assert books.tolist() == [[[4096, 8192]], [[12288, 0]]]
    assert fit_codes(spark.createDataFrame([], SCHEMA))[0].count() == 0
