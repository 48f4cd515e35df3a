"""Jobs without an exact statement: word vectors, epoch selection, augmented training set,
streaming scoring, the tagging run and lexicon files."""

import random

import numpy as np
from pyspark.sql import functions as F

from storetag.operators import text as TX
from storetag.operators.sampling import split_train_valid_test
from storetag.plans import model as M
from storetag.plans import text as T
from storetag.sources.tables import Tables, read_lexicon_files
from tests.oracle import spark_rows


def test_fit_word_vectors(spark, sf001):
    vecs = {r["word"]: np.array(r["vector"]) for r in T.fit_word_vectors(spark, sf001).collect()}
    t = Tables(spark, sf001)
    words, _ = TX.dictionary_words(t.lexicon)
    toks = t.stores.select(TX.segment(TX.clean_text("name"), words).alias("t")).filter(
        F.col("t").isNotNull() & (F.size("t") > 0))
    counts = toks.select(F.explode("t").alias("w")).groupBy("w").count().filter("count >= 5")
    assert set(vecs) == {r["w"] for r in counts.collect()}
    assert all(len(v) == 32 and np.all(np.isfinite(v)) for v in vecs.values())
    names = [[w for w in r["t"] if w in vecs] for r in toks.collect()]
    pairs = [(a, b) for n in names for i, a in enumerate(n) for b in n[i + 1:] if a != b]

    def cos(a, b):
        return float(vecs[a] @ vecs[b] / (np.linalg.norm(vecs[a]) * np.linalg.norm(vecs[b])))

    rng = random.Random(0)
    keys = sorted(vecs)
    together = np.mean([cos(a, b) for a, b in pairs])
    rand = np.mean([cos(*rng.sample(keys, 2)) for _ in range(len(pairs))])
    assert together > rand


def test_select_best_epoch_ignores_nan(spark):
    hist = spark.createDataFrame([(1, 0.5), (2, float("nan")), (3, 0.7), (4, 0.7)],
                                 "epoch int, valid_accuracy double")
    r = M.select_best_epoch_from(hist).collect()
    assert [(x["epoch"], x["valid_accuracy"]) for x in r] == [(3, 0.7)]


def test_augment_training_set_shape(spark, sf001):
    out = T.augment_training_set(spark, sf001)
    held = [c for c in out.columns if c not in ("variant", "is_original", "text")]
    split = split_train_valid_test(Tables(spark, sf001).labeled_stores).filter("split <> 'train'")
    assert spark_rows(out.filter("split <> 'train'").select(*held)) == spark_rows(split.select(*held))
    assert out.filter("split <> 'train' AND NOT is_original").count() == 0
    counts = out.filter(F.col("split") == "train").groupBy("id").count()
    assert counts.filter(~F.col("count").isin(1, 7)).count() == 0
    assert out.select("id", "variant").distinct().count() == out.count()


def test_lexicon_files(spark, tmp_path):
    # made-up dictionary files for the test
    (tmp_path / "retail.txt").write_text("超市\n 便利店　\n\n超市\n", encoding="utf-8")
    (tmp_path / "stop.txt").write_text("的\n", encoding="utf-8")
    raw = read_lexicon_files(spark, {"retail": str(tmp_path / "retail.txt"), "stop": str(tmp_path / "stop.txt")})
    got = sorted(tuple(r) for r in TX.lexicon_load(raw).collect())
    assert got == [("便利店", "retail"), ("的", "stop"), ("超市", "retail")]
