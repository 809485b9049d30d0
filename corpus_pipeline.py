"""A training corpus from raw documents, in five stages: toxic texts go, texts
without a recognisable language go, one of each group of near duplicates stays,
texts with benchmark passages go, and the rest is packed into sequences.

A stage takes the documents that the one before it kept, as a stored table, and
returns those it keeps with all their columns; the last returns packed pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuecast.llm.benchmark_index import contamination
from venuecast.llm.chunk_tokens import read_vocabulary
from venuecast.llm.language_mixture import UNKNOWN, fit_languages, identify_languages
from venuecast.llm.near_duplicates import near_duplicates
from venuecast.llm.toxicity_chain import document_toxicity_model, predict_chain
from venuecast.llm.vector_packing import pack_texts
from venuecast.sources.tables import materialize, read_table, scratch_path


def _filtered(docs: DataFrame, decide: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Rows of ``docs`` that ``decide`` (frame, text column) leaves. Columns have
    neutral names meanwhile, so those that an operator adds clash with none."""
    names = [f"column_{k}" for k in range(len(docs.columns))]
    left = decide(docs.toDF(*names), names[docs.columns.index("text")])
    return left.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns, strict=True)])


def _without(spark: SparkSession, docs: DataFrame, found: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose ``row_number`` is in ``found(texts)``.

    Keys may repeat, so rows are told apart by number. The numbers are stored
    with the rows: a second read of ``docs`` may be split in another way, once
    executors were lost or added, and would number them differently."""
    def others(frame: DataFrame, text: str) -> DataFrame:
        stored = materialize(frame.withColumn("row_number", F.monotonically_increasing_id()), scratch_path(spark, "numbered"))
        texts = stored.select("row_number", F.col(text).alias("text"))
        return stored.join(found(texts).select("row_number"), "row_number", "left_anti")

    return _filtered(docs, others)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier chain does not call toxic."""
    chain = document_toxicity_model(spark, sf_dir)
    return _filtered(docs, lambda frame, text: predict_chain(frame, chain, text).where(~F.col("is_toxic")))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text is in one of the corpus's languages; those
    without a letter go. Without any labelled document all stay."""
    model = fit_languages(docs)
    if not model.languages:
        return docs
    return _filtered(docs, lambda frame, text: identify_languages(frame, model, text).where(F.col("lang_pred") != UNKNOWN))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles,
    similarity of at least 0.8."""
    return _without(spark, docs, lambda texts: near_duplicates(texts, key="row_number").where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without a passage of ten words of a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _without(spark, docs, lambda texts: contamination(texts, benchmark, key="row_number").where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_texts(docs, vocabulary, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), scratch_path(spark, name.replace(" ", "-")))
    return docs
