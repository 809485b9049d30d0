"""Shards, fingerprints, packed sequences, token files and language-model
scores: exact round trips and laws on small made-up rows."""

import math
import os
import re
import subprocess
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import venuecast
from venuecast.llm.backoff_automaton import score_texts, word_chances
from venuecast.llm.chunk_tokens import read_vocabulary
from venuecast.llm.jump_sharding import jump_hash, write_shards
from venuecast.llm.syncmers import compare_with_edit
from venuecast.llm.token_files import _segment, hashed_slots, perfect_hash, read_documents, write_token_files
from venuecast.llm.vector_packing import Limits, pack, pack_texts

SCHEMA = "doc_id long, text string"
TEXTS = ["The quick brown fox jumps over the lazy dog", None, "", " ", "a  b\n\n c\t d 　 e \xa0f", "é É naïve Straße 漢字 🙂",
         "<|endoftext|> it's we'LL", "one", "the end " * 3000, "the quick brown fox"]
ROWS = [(10 * k, t) for k, t in enumerate(TEXTS)]


def test_jump_hash_moves_rows_only_into_the_new_shard():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 20000, dtype=np.uint64)
    before, after = jump_hash(keys, 24), jump_hash(keys, 25)
    moved = before != after
    assert set(after[moved]) == {24} and abs(moved.mean() - 1 / 25) < 0.01
    assert np.bincount(before).min() > 20000 / 24 * 0.8
    assert jump_hash(keys, 1).max() == 0


def _jump(key, shards):
    """One key after another, in whole numbers."""
    shard = target = 0
    while target < shards:
        shard = target
        key = (key * 2862933555777941757 + 1) % 2**64
        target = (shard + 1) * 2**31 // ((key >> 33) + 1)
    return shard


def test_jump_hash_equals_one_key_at_a_time():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 2000, dtype=np.uint64)
    for shards in (1, 2, 24, 1000):
        assert jump_hash(keys, shards).tolist() == [_jump(int(k), shards) for k in keys]


def test_shards_hold_every_row_once(spark, tmp_path):
    rows = [*ROWS, (0, TEXTS[0]), (None, "no key")]
    got = write_shards(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "5 as slot"), str(tmp_path / "shards"), "doc_id", 3).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert write_shards(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"), "doc_id", 3).count() == 0


def test_fingerprints_follow_shared_words(spark):
    words = [f"word{k}" for k in range(600)]
    rows = [(1, " ".join(words[:300])), (2, " ".join(words[:300])), (3, " ".join(words[300:])), (4, None), (5, "two words")]
    got = {r.doc_id: r for r in compare_with_edit(spark.createDataFrame([*rows, (None, "x")], SCHEMA)).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1].fingerprint == got[2].fingerprint and got[2].near_next == 1.0 and got[3].near_next == 0.0
    assert 0.3 < got[3].near_edited < 0.8 and got[4].fingerprint == ""
    assert compare_with_edit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_share_a_passage(spark):
    # Made-up words; the same 30 stand at different places of two long texts.
    shared = [f"shared{k}" for k in range(30)]
    texts = {2: [f"a{k}" for k in range(5000)] + shared, 1: shared + [f"b{k}" for k in range(5000)]}
    rows = [(i, " ".join(ws)) for i, ws in texts.items()]
    got = {r.doc_id: r for r in compare_with_edit(spark.createDataFrame(rows, SCHEMA)).collect()}
    places = {i: [(r.fingerprint[k:k + 8], int(r.fingerprint[k + 8:k + 16], 16)) for k in range(0, len(r.fingerprint), 16)] for i, r in got.items()}
    hashes = {i: Counter(h for h, _ in p) for i, p in places.items()}
    common = (hashes[1] & hashes[2]).total()
    assert common >= 5 and got[2].near_next == pytest.approx(common / (len(places[1]) + len(places[2]) - common))
    there = dict(places[2])
    assert {there[h] - at for h, at in places[1] if h in there and at <= 25} == {5000}


def test_packing_respects_all_limits():
    lengths = np.random.default_rng(1).integers(1, 300, 500)
    lengths[3] = 5000
    free = lengths // 2
    limits = Limits(tokens=512, segments=6, loss_tokens=200)
    rows = pack(lengths, free, limits)
    assert len(pack(np.zeros(0, int), np.zeros(0, int), limits)) == 0
    done, held = defaultdict(int), defaultdict(lambda: np.zeros(3, int))
    for example, start, length, sequence, offset in sorted(rows.tolist(), key=lambda r: (r[3], r[4])):
        assert offset == held[sequence][0]
        held[sequence] += [length, 1, max(0, start + length - max(start, free[example]))]
    for example, start, length, *_ in sorted(rows.tolist()):
        assert start == done[example]
        done[example] += length
    assert [done[k] for k in range(500)] == lengths.tolist()
    assert all((h <= [512, 6, 200]).all() for h in held.values())
    assert any(h[2] == 200 and h[0] < 512 and h[1] < 6 for h in held.values())


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _ids(vocabulary, text, end):
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_packed_pieces_rebuild_every_text(spark, vocabulary):
    pieces = pack_texts(spark.createDataFrame(ROWS, SCHEMA), vocabulary, end_id=0).collect()
    whole = defaultdict(list)
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(whole[r.doc_id]) and r.offset + r.length <= 1024
        whole[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert whole == {i: _ids(vocabulary, t, 0) for i, t in ROWS}


def test_perfect_hash_is_minimal():
    for n in (1, 2, 7, 3000):
        keys = np.unique(np.random.default_rng(n).integers(-(1 << 62), 1 << 62, n))
        assert sorted(hashed_slots(keys, perfect_hash(keys), len(keys))) == list(range(len(keys)))


def test_token_files_round_trip(spark, vocabulary, tmp_path):
    rows = [*ROWS, (20, "second row of a key")]
    stored = write_token_files(spark.createDataFrame([*rows, (None, "x")], SCHEMA), str(tmp_path / "files"), vocabulary, end_id=7)
    got = Counter((r.key, r.ids) for r in read_documents(stored).collect())
    assert got == Counter((i, np.array(_ids(vocabulary, t, 7), "<u4").tobytes()) for i, t in rows)
    assert sorted(r.key for r in read_documents(stored, [20, 50, 51, 999]).collect()) == [20, 20, 50]
    empty = write_token_files(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"), vocabulary, end_id=7)
    assert read_documents(empty).count() == 0


def test_scores_and_base_match_plain_counts(spark):
    rows = [(i, f"the cat sat on the mat and the cat ran {'again' if i % 3 else 'home'}") for i in range(40)] + [(98, None), (99, "NEW words the cat")]
    frame = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    got = {r.doc_id: r for r in score_texts(frame, frame["doc_id"] < 90).collect()}
    tokens = {i: [*re.findall(r"\S+", (t or "").lower()), ""] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if i < 90 for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert got[i].base_score == pytest.approx(base) and got[i].train_tokens == total
        assert (got[i].n_tokens, got[i].n_known) == (len(ws), sum(w in counts for w in ws))
    assert got[0].score > got[0].base_score + 5
    assert score_texts(frame.limit(0), frame["doc_id"] < 90).count() == 0


def test_every_state_spreads_probability_one():
    # Made-up texts; "new" stands for all words that they do not have.
    rows = [(k, t) for k, t in enumerate(["a b a b c", "a b c", "b a b a", "c c a", "a"])]
    counts = Counter(tuple([*t.split(), ""][i:i + n]) for _, t in rows for n in (1, 2, 3) for i in range(len(t.split()) + 2 - n))
    words = {s[0] for s in counts if len(s) == 1}
    tokens = sum(n for s, n in counts.items() if len(s) == 1)
    for history in ([], ["a"], ["b"], ["c"], ["new"], ["a", "b"], ["b", "a"], ["c", "b", "a"], ["new", "a"]):
        total = 0.0
        for word in [*words, "new"]:
            text = [*history, word]
            seen = [np.array([counts[tuple(text[i - k:i + 1])] if i >= k else 0 for i in range(len(text))]) for k in range(3)]
            total += word_chances(seen, np.arange(len(text)), tokens, len(words))[1][-1]
        assert total == pytest.approx(1)


def test_rare_sequences_count_in_a_large_corpus(spark):
    # Made-up texts: one rare phrase among 60,000 other words, in several blocks.
    rows = [(k, " ".join(f"w{(k * 7919 + j * j) % 997}" for j in range(600))) for k in range(100)]
    rows += [(200, "seldom heard phrase"), (300, "seldom heard phrase"), (301, "phrase heard seldom")]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("doc_id") < 300).collect()}
    assert got[300].base_score == pytest.approx(got[301].base_score) and got[300].score == pytest.approx(got[200].score)
    assert got[300].score > got[301].score + 5


def test_checksum_of_ids_is_that_of_zlib(spark, vocabulary):
    piece = pack_texts(spark.createDataFrame([(1, "one")], SCHEMA), vocabulary, end_id=0).selectExpr("crc32(ids) as c", "ids").first()
    assert piece.c == zlib.crc32(piece.ids)


def test_ids_wider_than_their_files_fail():
    with pytest.raises(ValueError, match="more than 2 bytes"):
        _segment(np.array([1]), np.array([70_000]), np.array([1]), 2)


def test_token_files_where_executors_lack_the_package(tmp_path):
    package = os.path.dirname(os.path.dirname(venuecast.__file__))
    job = f"""
import os, sys
sys.path.insert(0, {package!r})
from pyspark.sql import SparkSession
from venuecast.llm.chunk_tokens import read_vocabulary
from venuecast.llm.token_files import write_token_files
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
frame = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
print("stored", write_token_files(frame, {str(tmp_path / "ids")!r}, vocabulary, 2).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", job], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert "stored 1" in done.stdout, done.stderr[-2000:]
