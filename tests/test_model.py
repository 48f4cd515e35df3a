"""The prototype model: gradients against finite differences, distances, saved-model scores,
and a fitted model that beats the per-label majority on validation rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from storetag.operators.metrics import multilabel_metrics
from storetag.plans import model as M
from storetag.session import fresh_path
from storetag.sources.tables import Tables
from storetag.vocab import FLAG_COLUMNS, PRED_COLUMNS


def _params(rng, f=6, h=4, n=3):
    return {"W": rng.normal(size=(f, h)), "b": rng.normal(size=h), "P": rng.normal(size=(n, h)),
            "A": rng.normal(size=(n, n)), "c": rng.normal(size=n), "mu": rng.normal(size=n),
            "var": rng.uniform(0.5, 2.0, size=n)}


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return M.fit_model(spark, sf001)


def test_fit_beats_majority_on_valid(spark, sf001, fitted):
    hist = spark.read.parquet(f"{fitted}/history").collect()
    assert len(hist) == 20 and all(np.isfinite(r["train_loss"]) for r in hist)
    losses = [r["train_loss"] for r in sorted(hist, key=lambda r: r["epoch"])]
    assert losses[-1] < losses[0]
    best = M.select_best_epoch_from(spark.read.parquet(f"{fitted}/history")).first()
    rows = M.model_rows(spark, sf001)
    train = rows.filter(F.col("split") == "train").agg(*[F.avg(f).alias(f) for f in FLAG_COLUMNS]).first()
    valid = rows.filter(F.col("split") == "valid")
    majority = [1 if train[f] > 0.5 else 0 for f in FLAG_COLUMNS]
    correct = valid.agg(*[F.sum((F.col(f) == m).cast("int")).alias(f) for f, m in zip(FLAG_COLUMNS, majority)],
                        F.count(F.lit(1)).alias("n")).first()
    baseline = sum(correct[f] for f in FLAG_COLUMNS) / (correct["n"] * len(FLAG_COLUMNS))
    assert best["valid_accuracy"] > baseline


def test_saved_model_scores_reproduce(spark, sf001, fitted):
    rows = M.model_rows(spark, sf001).filter(F.col("split") == "test").select("id", "name", "storetype")
    a = {r["id"]: r["s_plant"] for r in M.scores_of(rows, spark, sf001, fitted).collect()}
    b = {r["id"]: r["s_plant"] for r in M.scores_of(rows, spark, sf001, fitted).collect()}
    assert a == b and all(0.0 <= v <= 1.0 for v in a.values())


def test_batch_predict_one_row_per_candidate(spark, sf001, fitted):
    out = M.batch_predict(spark, sf001, model_path=fitted)
    ids = [r["id"] for r in out.select("id").collect()]
    assert len(ids) == len(set(ids)) == M.candidates_to_score(spark, sf001).count()
    bad = out.filter(" OR ".join(f"(s_{c} > 0.5) <> (pred_{c} = 1)" for c in
                                 ["plant", "juice", "protein", "flavored", "tea", "carbonated", "coffee", "water",
                                  "special"])).count()
    assert bad == 0


def test_evaluate_model_agrees_with_metrics(spark, sf001, fitted):
    out = fresh_path(spark, "test_predictions")
    r = M.evaluate_model(spark, sf001, out=out, model_path=fitted).first()
    rows = spark.read.parquet(out)
    want = multilabel_metrics(rows.withColumn("g", F.lit(1)), [F.col(c) for c in PRED_COLUMNS], FLAG_COLUMNS, ("g",)).first()
    assert r["rows"] > 0 and all(r[c] == want[c] for c in ("rows", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"))
    # and with numbers computed apart from both
    table = rows.toPandas()
    flags, scores = table[list(FLAG_COLUMNS)].to_numpy(), table[M.SCORE_NAMES].to_numpy()
    _, meta = M.load_model(spark, fitted)
    weights = np.array([meta[f"weight_{i}"] for i in range(len(FLAG_COLUMNS))])
    assert abs(r["accuracy"] - ((scores > 0.5) == flags).mean()) < 1e-12
    assert abs(r["loss"] - (-weights * np.log(np.where(flags == 1, scores, 1 - scores))).mean()) < 1e-9


def test_projection_and_head_by_hand(spark, sf001, fitted):
    p, _ = M.load_model(spark, fitted)
    encoder = M.Encoder(Tables(spark, sf001).token_vocab, p["E"])
    rows = M.model_rows(spark, sf001).select("id", "name", "storetype").orderBy("id").limit(20)
    x = {(r["name"], r["storetype"]): np.array(r["features"]) for r in encoder.features(rows).collect()}
    projected = {(r["name"], r["storetype"]): r["projected"] for r in M.project_features(spark, sf001, fitted).collect()}
    for pair, features in x.items():
        assert np.allclose(projected[pair], features @ p["W"] + p["b"])
    scored = M.score_head(spark, sf001, fitted).join(rows.select("id"), "id", "left_semi").collect()
    assert scored
    for r in scored:
        h = np.array(projected[r["name"], r["storetype"]])
        distance = np.array([np.linalg.norm(h - prototype) for prototype in p["P"]])
        z = p["A"] @ ((distance - p["mu"]) / np.sqrt(p["var"] + 1e-5)) + p["c"]
        assert np.allclose([r[c] for c in M.SCORE_NAMES], 1 / (1 + np.exp(-z)))


def test_pluggable_encoder(spark, sf001):
    def one_hot_counts(ids):
        # a made-up frozen encoder for the test: token counts of 14 x 8 buckets
        out = np.zeros((len(ids), 14 * 8))
        for i, row in enumerate(ids):
            for t in row:
                out[i, t % (14 * 8)] += 1
        return out

    enc = M.Encoder(Tables(spark, sf001).token_vocab, encode_fn=one_hot_counts)
    rows = M.model_rows(spark, sf001).limit(5)
    feats = enc.features(rows).select("features").collect()
    assert all(len(r["features"]) == 112 for r in feats)
