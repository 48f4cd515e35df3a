"""Physical plans of the main jobs: no row-at-a-time Python, no cartesian products,
map-side partial aggregation of the stock log, and filters and columns pushed to the scan."""

import pytest

from storetag.operators import ensemble as E
from storetag.operators import metrics as M
from storetag.operators import prepare as P
from storetag.plans import text as T
from storetag.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def jobs(t, d, spark):
    ext = P.training_extract(t.store_skus, t.sku_labels, t.stores)
    return {
        "training_table": P.training_table(ext),
        "candidate_table": P.candidate_table(P.candidate_extract(t.stores, t.store_categories, t.store_skus,
                                                                  t.sku_labels)),
        "stock_orphans": P.stock_orphans(t.store_skus, t.stores, t.sku_labels),
        "vote": E.vote(t.model_scores),
        "multilabel_metrics": M.model_multilabel_metrics(E.score_pairs(t.model_scores, t.labeled_stores)),
        "clean_names": T.clean_names(spark, d),
    }


@pytest.fixture(scope="module")
def plans(spark, sf001):
    t = Tables(spark, sf001)
    return {k: plan_of(v) for k, v in jobs(t, sf001, spark).items()}


def test_no_row_at_a_time_python_or_cartesian(plans):
    for name, plan in plans.items():
        assert "BatchEvalPython" not in plan, name
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name


def test_stock_log_is_aggregated_before_the_shuffle(spark, sf001):
    t = Tables(spark, sf001)
    plan = P.training_extract(t.store_skus, t.sku_labels, t.stores)._jdf.queryExecution().executedPlan().toString()
    scan = plan.index("store_skus.parquet")
    partial = plan.rfind("HashAggregate(keys=[store_id", 0, scan)
    exchange = plan.rfind("Exchange hashpartitioning(store_id", 0, scan)
    assert partial > exchange >= 0, plan


def test_scans_are_pruned_and_filtered(spark, sf001):
    t = Tables(spark, sf001)
    plan = plan_of(P.training_extract(t.store_skus, t.sku_labels, t.stores))
    assert "ReadSchema: struct<store_id:string,sku_code:string>" in plan
    assert "PushedFilters: [IsNotNull(sku_name)" in plan or "IsNotNull(sku_name)" in plan
    cand = plan_of(P.candidate_extract(t.stores, t.store_categories, t.store_skus, t.sku_labels))
    assert "StringContains(appcode,,)" in cand


def test_no_unpartitioned_window_over_data(plans):
    for name, plan in plans.items():
        for line in plan.splitlines():
            if line.strip().startswith(("Window ", "+- Window ", ":- Window ")) or " Window [" in line:
                assert "], [], [" not in line, (name, line)


def test_orphan_check_scans_the_log_twice(plans):
    assert plans["stock_orphans"].count("store_skus.parquet") == 2
