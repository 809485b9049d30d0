"""Toxicity by a classifier chain.

Linear models predict the categories one after another; each later model also
sees the probabilities of the earlier categories. In training those come from
models that did not see the row (out-of-fold), so a later model learns how far
an earlier one can be trusted on new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.llm.columnar import ALPHANUMERIC, word_chunks
from venuecast.sources.tables import read_table

# Labelled rows that the models are fitted on, chosen by a hash of their key.
SAMPLE_ROWS = 10_000
# Words with the strongest link to each category that become features.
WORDS_PER_CATEGORY = 200
# A feature stands in at least this many labelled texts and deviates from
# chance by at least this G statistic (one in 10,000).
LEAST_TEXTS, LEAST_G = 3, 15.1
FOLDS = 4
RIDGE = 1.0


@dataclass(frozen=True)
class ToxicityChain:
    """Sorted word hashes, and per category: weights (words, earlier
    categories, constant) and the probability from which it is predicted."""

    categories: tuple[str, ...]
    words: np.ndarray
    weights: tuple[np.ndarray, ...]
    thresholds: tuple[float, ...]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the constant.

    A step that does not lower the loss is halved: where a few words separate
    the labels, whole steps would overshoot and end far from the minimum."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    w = np.zeros(x.shape[1])
    share = np.clip(y.mean() if len(y) else 0.5, 1e-4, 1 - 1e-4)
    w[-1] = np.log(share / (1 - share))
    ridge = np.full(len(w), RIDGE)
    ridge[-1] = 1e-6

    def loss(w):
        z = x @ w
        return np.logaddexp(0, z).sum() - y @ z + ridge @ w**2 / 2

    now = loss(w)
    for _ in range(steps):
        p = _sigmoid(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, x.T @ (y - p) - ridge * w)
        after = loss(w + step)
        while after > now and np.abs(step).max() >= 1e-3:
            step = step / 2
            after = loss(w + step)
        if after > now:
            break
        w, now = w + step, after
        if np.abs(step).max() < 1e-3:
            break
    return w


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability that separates the labels best by F1 (no positive label:
    above 1, so nothing is predicted). It lies halfway to the next lower score."""
    if not y.any():
        return 2.0
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    f1[:-1][p[order][:-1] == p[order][1:]] = 0
    cut = int(f1.argmax())
    return float((p[order][cut] + p[order][min(cut + 1, len(y) - 1)]) / 2)


def _word_counts(texts: DataFrame, categories: list[str]) -> DataFrame:
    """(word, n, categories): texts that hold each word, and the positive ones
    among them, already summed within each batch."""

    def count(batches):
        for batch in batches:
            labels = [batch.column(k + 1).to_numpy() for k in range(len(categories))]
            for low, _, hashes, first in word_chunks(batch.column(0), ALPHANUMERIC):
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                order = np.lexsort((owner, hashes))
                word, owner = hashes[order], owner[order]
                fresh = np.ones(len(word), bool)
                fresh[1:] = (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
                word, owner = word[fresh], low + owner[fresh]
                starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][:len(word)])
                if len(starts):
                    sums = [np.add.reduceat(x, starts) for x in (np.ones(len(word), int), *[y[owner] for y in labels])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(word[starts].view(np.int64)), *[pa.array(x.astype(np.int64)) for x in sums]],
                        names=["word", "n", *categories])

    partial = texts.select("text", *categories).mapInArrow(
        count, ", ".join(["word long, n long", *[f"`{c}` long" for c in categories]]))
    return partial.groupBy("word").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in categories])


def _deviation(n, hits, total, positive):
    """G statistic of a word's texts against the share of positive ones."""
    def part(k, m, share):
        return F.when(k > 0, k * F.log(k / (m * share))).otherwise(0.0)

    share = positive / total
    return 2 * (part(hits, n, F.lit(share)) + part(n - hits, n, F.lit(1 - share)))


def feature_matrix(column: pa.Array, words: np.ndarray) -> np.ndarray:
    """Which of the (sorted) words each text holds."""
    out = np.zeros((len(column), len(words)), np.float32)
    if len(words):
        for low, high, hashes, first in word_chunks(column, ALPHANUMERIC):
            at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
            known = np.flatnonzero(words[at] == hashes)
            out[low + np.searchsorted(first, known, "right") - 1, at[known]] = 1
    return out


def fit_chain(labelled: DataFrame, categories: list[str], key: str = "doc_id", text: str = "text",
              sample_rows: int = SAMPLE_ROWS) -> ToxicityChain:
    """Fit one model per category, in this order, on at most ``sample_rows``
    rows with text and 0/1 labels. Equal texts fall into one fold. Without
    usable rows the chain predicts nothing."""
    whole = F.lit(True)
    for c in categories:
        whole = whole & F.col(c).isin(0, 1)
    sample = (labelled.where(whole & F.col(text).isNotNull()).select(key, F.col(text).alias("text"), *[
        F.col(c).cast("int").alias(c) for c in categories]).orderBy(F.xxhash64(key), F.xxhash64(text)).limit(sample_rows))
    sample = sample.select("text", *categories, F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")).persist()
    try:
        total, *positive = sample.agg(F.count("*"), *[F.sum(c) for c in categories]).first()
        usable = [c for c, n in zip(categories, positive, strict=True) if n and n < total]
        chosen: set[int] = set()
        if usable:
            counts = _word_counts(sample, categories).where(F.col("n") >= LEAST_TEXTS)
            scored = counts.select("word", *[
                _deviation(F.col("n"), F.col(c), total, positive[categories.index(c)]).alias(c) for c in usable]).persist()
            for c in usable:
                top = scored.where(F.col(c) >= LEAST_G).orderBy(F.desc(c), "word").limit(WORDS_PER_CATEGORY)
                chosen |= {r["word"] for r in top.select("word").collect()}
            scored.unpersist()
        words = np.sort(np.array(sorted(chosen), np.int64).view(np.uint64))

        def features(batches):
            for batch in batches:
                found = feature_matrix(batch.column(0), words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([np.flatnonzero(row).astype(np.int32) for row in found], pa.list_(pa.int32())), *batch.columns[1:]],
                    names=["found", *categories, "fold"])

        schema = ", ".join(["found array<int>", *[f"`{c}` int" for c in categories], "fold int"])
        rows = sample.mapInArrow(features, schema).toArrow()
    finally:
        sample.unpersist()
    found = rows["found"].combine_chunks()
    x = np.zeros((len(rows), len(words)), np.float32)
    x[np.repeat(np.arange(len(rows)), np.diff(found.offsets.to_numpy())), found.flatten().to_numpy()] = 1
    fold = rows["fold"].to_numpy()
    weights, thresholds = [], []
    for c in categories:
        y = rows[c].to_numpy().astype(float)
        aside = np.zeros(len(y))
        for f in range(FOLDS):
            w = fit_logistic(x[fold != f], y[fold != f])
            aside[fold == f] = _sigmoid(x[fold == f] @ w[:-1] + w[-1])
        weights.append(fit_logistic(x, y))
        thresholds.append(best_threshold(aside, y))
        x = np.column_stack([x, aside.astype(np.float32)])
    return ToxicityChain(tuple(categories), words, tuple(weights), tuple(thresholds))


def predict_chain(frame: DataFrame, chain: ToxicityChain, text: str = "text") -> DataFrame:
    """Add, per category, its probability ``p_<category>`` and a boolean
    ``is_<category>``. Whole texts are read; a null text has no words. Columns
    of the same names are replaced, all others are kept."""
    added = [f"{kind}_{c}" for c in chain.categories for kind in ("p", "is")]
    names = [c for c in frame.columns if c not in added]
    schema = frame.select(*names, *[F.lit(0.0 if a.startswith("p_") else False).alias(a) for a in added]).schema
    at = names.index(text)

    def predict(batches):
        for batch in batches:
            parts = []
            for low in range(0, batch.num_rows, 1024):
                x = feature_matrix(batch.column(at).slice(low, 1024), chain.words)
                for w in chain.weights:
                    x = np.column_stack([x, _sigmoid(x @ w[:-1] + w[-1])])
                parts.append(x[:, len(chain.words):])
            p = np.concatenate(parts) if parts else np.zeros((0, len(chain.categories)))
            out = []
            for k, threshold in enumerate(chain.thresholds):
                out += [pa.array(p[:, k].astype(float)), pa.array(p[:, k] >= threshold)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *out], names=[*names, *added])

    return frame.select(*names).mapInArrow(predict, schema)


def document_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """The chain low quality -> toxic, learned from the labelled documents."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    # The few labelled rows that are needed are chosen before texts are read.
    chosen = labels.dropna().orderBy(F.xxhash64("doc_id")).limit(SAMPLE_ROWS)
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit_chain(texts, ["low_quality", "toxic"])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = predict_chain(docs, document_toxicity_model(spark, data_dir))
    return found.select("doc_id", F.col("is_toxic").alias("toxic"), F.col("p_toxic").alias("score"),
                        "p_low_quality", F.col("is_low_quality").alias("low_quality"))
