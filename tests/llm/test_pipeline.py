"""The pipeline's stages one after the other on small made-up documents, odd rows included."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storetag.session import fresh_path

COLUMNS = "doc_id long, text string, lang string, _copy int"


@pytest.fixture(scope="module")
def folder(spark):
    """Two made-up languages, labels, copies, near copies and rows without text, language or id."""
    words = {"en": "the boat drifts past green hills and quiet farms", "de": "das boot treibt still an grünen hügeln vorbei"}
    rows = []
    for i in range(300):
        lang = "en" if i % 2 else "de"
        base = words[lang].split()
        text = " ".join(base[(i * k) % len(base)] + ("" if k % 3 else str(i * k)) for k in range(1, 40))
        rows.append((i, text, lang, 1))
    rows += [(1000, rows[0][1], None, 2), (1001, rows[1][1] + " ", "en", 2), (1002, None, None, 3), (1003, "", "en", 3), (None, "the boat and the hills", None, 4), (1004, "12 !", "de", 5)]
    path = fresh_path(spark, "pipeline-test")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 10 > 0), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("arrow", ["true", "false"])
def test_stages_keep_what_they_should(spark, folder, arrow):
    key = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, arrow)
    try:
        docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
        for name, stage in corpus_pipeline.STAGES:
            path = fresh_path(spark, "stage")
            stage(spark, docs, folder).write.parquet(path)
            columns, docs = docs.columns, spark.read.parquet(path)
            assert docs.columns[: len(columns)] == columns
            seen[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    finally:
        spark.conf.set(key, before)
    assert not seen["language"] & {1002, 1003, 1004} and len(seen["language"]) > 295
    assert not seen["exact copies"] & {1000} and len(seen["exact copies"] & {1, 1001}) == 1
    assert len(seen["near copies"]) > 200
    assert docs.where("size(token_ids) = 0 or restored is null").isEmpty()


def test_empty_documents(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).where(F.lit(True)).count() == 0
