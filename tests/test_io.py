"""Round trips through CSV, the serving database, lake tables and exports."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from storetag.plans import model
from storetag.session import fresh_path
from storetag.sources.tables import Tables
from tests.oracle import spark_rows


def test_csv_keeps_quotes_breaks_and_blanks(spark):
    # made-up values for the test
    rows = [("007", 'q"u,o\nte', " a　", None, ""), ("8", "🍵", "NA", "", None)]
    df = spark.createDataFrame(rows, "id string, a string, b string, c string, d string")
    path = fresh_path(spark, "csv_test")
    from storetag.sources import csv_io
    csv_io.write_csv(df, path)
    back = csv_io.read_csv_text(spark, path, ["d", "c", "b", "a", "id"]).select("id", "a", "b", "c", "d")
    assert spark_rows(back) == spark_rows(df)


def test_resume_export_exactly_once(spark, sf001):
    path = fresh_path(spark, "resume_test")
    t = Tables(spark, sf001)
    from storetag.operators import prepare as P
    from storetag.sources.export import resumable_export
    ext = P.candidate_extract(t.stores, t.store_categories, t.store_skus, t.sku_labels)
    partial = resumable_export(ext, path, rows_per_file=100, steps=4, stop_after=2)
    assert partial.count() == 0
    # a restart exports the staged rows, so it does not matter that the source is gone by now
    full = resumable_export(ext.limit(0), path, rows_per_file=100)
    assert spark_rows(full) == spark_rows(ext)
    for f in glob.glob(os.path.join(path, "data", "*", "*.parquet")):
        assert pq.read_metadata(f).num_rows <= 100
