"""Language identification as mixture inference.

Each language is a distribution over hashed three-byte grams, counted over all
labelled texts. A text is a mixture of languages: expectation-maximisation
estimates its proportions, and the set of languages is chosen by penalised
likelihood, so a text gets a second language only when that explains it
clearly better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.llm.columnar import chunks, text_bytes
from venuecast.sources.tables import read_table

UNKNOWN = "und"
GRAM_BUCKETS = 4096
# Neighbouring grams share two of three bytes, so a text has about a third as
# many independent observations as grams.
GRAM_OVERLAP = 3
EM_STEPS = 12

# Letters keep their (lowered) byte, all else becomes a blank.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 256)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


@dataclass(frozen=True)
class LanguageModel:
    """Gram probabilities, one row per language (a few thousand numbers each)."""

    languages: tuple[str, ...]
    grams: np.ndarray


def gram_counts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Counts of hashed grams that hold a letter: one row per text, in chunks
    of texts given as (first, last exclusive, counts). A blank is put before and
    after each text, so that the shortest word has a gram."""
    data, offsets = text_bytes(column)
    for low, high in chunks(offsets, rows=256):
        size = np.diff(offsets[low:high + 1])
        x = np.full(int(size.sum()) + 2 * (high - low), 32, np.uint32)
        x[np.arange(size.sum()) + np.repeat(2 * np.arange(high - low) + 1, size)] = _LETTERS[data[offsets[low]:offsets[high]]]
        code = x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:]
        bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)
        owner = np.repeat(np.arange(high - low), size + 2)
        ok = (owner[2:] == owner[:-2]) & (code != 0x202020)
        counts = np.bincount(owner[:-2][ok] * GRAM_BUCKETS + bucket[ok], minlength=(high - low) * GRAM_BUCKETS)
        yield low, high, counts.reshape(high - low, GRAM_BUCKETS).astype(np.float32)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count grams per language over all rows with a label.

    Each task sends one sum per language and bucket; the driver gets
    languages x buckets numbers, whatever the number of rows. Rows with a null
    label or text teach nothing. Without labelled rows the model is empty.
    """

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for low, high, counts in gram_counts(batch.column(0)):
                for name in set(langs[low:high]):
                    own = counts[langs[low:high] == name].sum(axis=0, dtype=np.float64)
                    sums[name] = sums.get(name, 0) + own
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [name] * GRAM_BUCKETS, "bucket": np.arange(GRAM_BUCKETS), "n": total.astype(np.int64)})

    rows = (labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
            .where("text is not null and lang is not null")
            .mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect())
    languages = tuple(sorted({r["lang"] for r in rows}))
    grams = np.full((len(languages), GRAM_BUCKETS), 0.5)
    for r in rows:
        grams[languages.index(r["lang"]), r["bucket"]] += r["n"]
    return LanguageModel(languages, (grams / grams.sum(axis=1, keepdims=True)).astype(np.float32))


def mixture_weights(counts: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Language proportions of each text (rows sum to 1; no grams: zeros)."""
    n = counts.sum(axis=1)
    k = len(grams)
    weights = np.zeros((len(counts), k), np.float32)
    rows = np.flatnonzero(n)
    if not len(rows):
        return weights
    counts, n = counts[rows], n[rows]
    penalty = 0.5 * np.log(n)

    def fit(counts, n, start):
        w = start
        for _ in range(EM_STEPS):
            gain = (counts / (w @ grams)) @ grams.T / n[:, None]
            w = w * gain
            w /= w.sum(axis=1, keepdims=True)
        mixed = w @ grams
        gain = (counts / mixed) @ grams.T / n[:, None]
        likelihood = np.einsum("ij,ij->i", counts, np.log(mixed)) / GRAM_OVERLAP
        # The best likelihood with these languages is at most this much higher.
        slack = n * np.log(np.maximum(gain.max(axis=1), 1)) / GRAM_OVERLAP
        return w, likelihood, slack

    alone = counts @ np.log(grams).T / GRAM_OVERLAP
    best = np.eye(k, dtype=np.float32)[alone.argmax(axis=1)]
    cost = penalty - alone.max(axis=1)
    w, likelihood, slack = fit(counts, n, np.full((len(rows), k), 1 / k, np.float32))
    # No set of two or more languages can win where even this bound loses.
    left = np.flatnonzero(2 * penalty - likelihood - slack < cost)
    w = w[left]
    for size in range(k, 1, -1):
        if not len(left):
            break
        w, likelihood, _ = fit(counts[left], n[left], w)
        now = size * penalty[left] - likelihood
        better = now < cost[left]
        best[left[better]], cost[left[better]] = w[better], now[better]
        smallest = np.where(w > 0, w, 2).argmin(axis=1)
        several = np.flatnonzero((w > 0).sum(axis=1) > 1)
        w[several, smallest[several]] = 0
        w /= w.sum(axis=1, keepdims=True)
    weights[rows] = best
    return weights


def identify_languages(frame: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share of the text) and ``lang_mix``
    (all languages with a share, as a map) to every row.

    A null text, one without a letter or an empty model gives ``und``, score 0
    and an empty map. Ties go to the language that sorts first. Columns of the
    same names are replaced; all others are kept.
    """
    names = [c for c in frame.columns if c not in ("lang_pred", "score", "lang_mix")]
    known = frame.select(*names)
    schema = known.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0),
                                "lang_mix": F.create_map(F.lit(""), F.lit(0.0))}).schema
    at = names.index(text)

    def predict(batches):
        for batch in batches:
            mix = np.zeros((batch.num_rows, max(1, len(model.languages))))
            if model.languages:
                for low, high, counts in gram_counts(batch.column(at)):
                    mix[low:high] = mixture_weights(counts, model.grams)
            lettered = _has_letter(batch.column(at)) & (mix.sum(axis=1) > 0)
            top = mix.argmax(axis=1)
            pred = [model.languages[t] if ok else UNKNOWN for t, ok in zip(top, lettered, strict=True)]
            score = np.where(lettered, mix[np.arange(len(mix)), top], 0.0)
            maps = [[(name, float(x)) for name, x in zip(model.languages, row, strict=False) if x > 0] if ok else []
                    for row, ok in zip(mix, lettered, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(pred, pa.string()), pa.array(np.clip(score, 0, 1)),
                 pa.array(maps, pa.map_(pa.string(), pa.float64()))],
                names=[*names, "lang_pred", "score", "lang_mix"])

    return known.mapInArrow(predict, schema)


def _has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text holds a Unicode letter."""
    return pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)


def held_out(doc_id: str, parts: int, part: int = 2):
    """A fixed share of documents by the checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    aside = F.coalesce(held_out("doc_id", 4), F.lit(False))
    model = fit_languages(docs.where(~aside))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", aside.alias("held_out"), "lang_pred", "score", "lang_mix")
