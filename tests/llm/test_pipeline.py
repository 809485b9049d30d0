"""The corpus pipeline's stages on small made-up tables."""

import random

import pytest

import corpus_pipeline as pipeline

# Invented words; the last two stand for insults.
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "se", "to") for b in ("dan", "fer", "gil", "hov", "jun")]
INSULTS = ("zorkish", "blemmo")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, ROW_NUMBER int, kept string"


def _text(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents 0-199 are plain, every tenth toxic; 200 and 201 are near copies
    of 1, 202 holds a benchmark passage, 203-205 have no text; 206 repeats 3."""
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = {i: _text(i) + (f" {INSULTS[0]} {INSULTS[1]} {INSULTS[i // 10 % 2]}" if i % 10 == 0 else "") for i in range(200)}
    passage = _text("benchmark", 12)
    texts |= {200: texts[1] + " dan", 201: texts[1], 202: f"{_text(202)} {passage} {_text(203)}", 203: None, 204: "", 205: "12 34"}
    rows = [(i, t, "xx", "made up", len(t or ""), 7, "no") for i, t in texts.items()]
    rows += [(3, texts[3], None, None, None, None, None), (None, _text("keyless"), None, None, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 10 == 0)) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def _kept(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    return sorted((r.doc_id for r in left.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_filters_drop_what_they_name_and_keep_the_rest(spark, tables):
    everything = [*range(4), 3, *range(4, 206), None]
    assert _kept(spark, tables, pipeline.drop_toxic) == [i for i in everything if i is None or i >= 200 or i % 10]
    assert _kept(spark, tables, pipeline.drop_unknown_language) == [i for i in everything if i not in (203, 204, 205)]
    assert _kept(spark, tables, pipeline.drop_contaminated) == [i for i in everything if i != 202]
    left = _kept(spark, tables, pipeline.drop_near_duplicates)
    assert len(left) == len(everything) - 3 and left.count(3) == 1
    assert len({1, 200, 201} & set(left)) == 1


def test_row_numbers_survive_another_split_of_the_table(spark, tables):
    """Between two reads the table is cut into other partitions, as happens when
    executors come or go."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)

    def found(texts):
        wanted = texts.where(f"text like '%{_text('benchmark', 12)}%'").select("row_number")
        spark.conf.set(setting, "2000")
        return wanted

    try:
        left = {r.doc_id for r in pipeline._without(spark, docs, found).collect()}
    finally:
        spark.conf.set(setting, before)
    assert left == {*range(206), None} - {202}


def test_whole_pipeline_and_empty_tables(spark, tables, tmp_path):
    packed = pipeline.run(spark, tables)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert not ids & {*range(0, 200, 10), 202, 203, 204, 205} and len(ids & set(range(200))) >= 179
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
