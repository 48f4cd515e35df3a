"""The stacking model: holdout accuracy against single models, saved coefficients and folds."""

import math

import pytest
from pyspark.sql import functions as F

from storetag.functions.exprs import threshold
from storetag.operators import ensemble as E
from storetag.operators import sampling as S
from storetag.operators import stacking as ST
from storetag.plans import ensemble as EN
from storetag.session import fresh_path
from storetag.sources.tables import Tables
from storetag.vocab import FLAG_COLUMNS, PRED_COLUMNS
from tests.oracle import spark_rows

MODELS = E.DEFAULT_STACK_MODELS


@pytest.fixture(scope="module")
def parts(spark, sf001):
    t = Tables(spark, sf001)
    feats = E.stack_features(t.model_scores, t.labeled_stores, MODELS)
    hold = S.split_holdout(t.labeled_stores)
    coef = ST.fit_stacker(feats, hold, MODELS)
    return feats, hold, coef


def test_holdout_accuracy_at_least_best_single_model(spark, parts):
    feats, hold, coef = parts
    pred = ST.stack_predict(feats, coef, MODELS)
    rows = ST.complete_rows(feats, MODELS).join(hold.filter("split = 'holdout'"), "id").join(
        pred.select("id", "label", "pred"), ["id", "label"])
    aggs = [F.avg((F.col("pred") == F.col("target")).cast("double")).alias("stack")]
    aggs += [F.avg((threshold(f"score_{m}") == F.col("target")).cast("double")).alias(m) for m in MODELS]
    for r in rows.groupBy("label").agg(*aggs).collect():
        assert r["stack"] >= max(r[m] for m in MODELS) - 0.01, r


def test_scores_recompute_from_coefficients(spark, parts):
    feats, _, coef = parts
    w = {(r["label"], r["feature"]): r["weight"] for r in coef.collect()}
    for r in ST.stack_predict(feats, coef, MODELS).join(feats, ["id", "label"]).limit(500).collect():
        z = w[(r["label"], "bias")] + sum(w[(r["label"], m)] * r[f"score_{m}"] for m in MODELS)
        assert abs(r["score"] - 1 / (1 + math.exp(-z))) < 1e-9
        assert r["pred"] == (1 if r["score"] > 0.5 else 0)


def test_model_store_reloads_identically(spark, sf001):
    path = fresh_path(spark, "stacker_test")
    saved = EN.fit_stacker(spark, sf001, out=path)
    reloaded = EN.model_store(spark, sf001, coefficients=path)
    assert spark_rows(reloaded, places=17) == spark_rows(saved, places=17)
    feats = EN.stack_features(spark, sf001)
    a = ST.stack_predict(feats, saved, MODELS)
    b = ST.stack_predict(feats, reloaded, MODELS)
    assert spark_rows(a, places=17) == spark_rows(b, places=17)


def test_kfold_select_picks_one_setting(spark, sf001):
    rows = EN.kfold_select(spark, sf001).collect()
    assert sum(r["chosen"] for r in rows) == 1
    best = max(r["mean_accuracy"] for r in rows)
    assert [r for r in rows if r["chosen"]][0]["mean_accuracy"] == best
    assert all(r["folds"] == 5 for r in rows)


def test_stacked_vote_agrees_with_label_predictions(spark, parts, sf001):
    feats, _, coef = parts
    scores = Tables(spark, sf001).model_scores
    votes = {r["id"]: r for r in ST.stacked_vote(scores, coef, MODELS).collect()}
    assert votes.keys() == {r["id"] for r in E.unique_model_rows(scores, MODELS).select("id").collect()}
    column = dict(zip(FLAG_COLUMNS, PRED_COLUMNS))
    known = {(r["id"], column[r["label"]]): r["pred"] for r in ST.stack_predict(feats, coef, MODELS).collect()}
    assert known and all(votes[i][c] == p for (i, c), p in known.items())


def test_changed_labels_change_the_predictions(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    t.model_scores.write.parquet(f"{tmp_path}/model_scores.parquet")
    flipped = [(1 - F.col(f)).alias(f) for f in FLAG_COLUMNS]
    labeled = t.labeled_stores
    labeled.write.parquet(f"{tmp_path}/labeled_stores.parquet")
    before = EN.stack_predict(spark, str(tmp_path)).agg(F.avg("pred")).first()[0]
    labeled.select("id", "name", "storetype", *flipped).write.mode("overwrite").parquet(f"{tmp_path}/labeled_stores.parquet")
    after = EN.stack_predict(spark, str(tmp_path)).agg(F.avg("pred")).first()[0]
    assert abs(before + after - 1) < 0.2 and before != after
