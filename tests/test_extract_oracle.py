"""Extract jobs against their DuckDB statements, on a regular and a deliberately dirty table set."""

import pytest

from storetag.plans import extract as X
from storetag.plans import reference_sql
from storetag.session import fresh_path
from tests.oracle import assert_same

JOBS = {
    "training_extract": X.training_extract,
    "training_table": X.training_table,
    "stage_counts": X.stage_counts,
    "candidate_extract": X.candidate_extract,
    "candidate_table": X.candidate_table,
    "candidate_known_flags": X.candidate_known_flags,
    "fill_missing_category": X.fill_missing_category,
    "stock_orphans": X.stock_orphans,
    "sku_label_conflicts": X.sku_label_conflicts,
    "preview_rows": X.preview_rows,
    "find_name_pattern": X.find_name_pattern,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stages_counted_while_writing(spark, data_root, which):
    d, path = f"{data_root}/{which}", fresh_path(spark, "training")
    X.training_table(spark, d, path)
    assert_same(spark.read.parquet(f"{path}_report/stages"), reference_sql("stage_counts"), d)
