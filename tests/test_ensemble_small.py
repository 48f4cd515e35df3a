"""Voting, alignment and metrics on hand-made rows, including ties, NaN and missing ids."""

import math

from pyspark.sql import functions as F

from storetag.operators import ensemble as E
from storetag.operators import metrics as M
from storetag.vocab import FLAG_COLUMNS, SCORE_COLUMNS

SCHEMA = "model string, id string, name string, storetype string, " + ", ".join(f"{c} double" for c in SCORE_COLUMNS)


def _row(model, id_, s):
    return (model, id_, f"n_{id_}", "t", s, *[0.0] * 8)


def test_vote_cases(spark):
    nan = float("nan")
    rows = [_row("proto", "a", 0.9), _row("siamese", "a", 0.8), _row("proto", "b", 0.5), _row("siamese", "b", 0.5),
            _row("proto", "c", 0.9), _row("siamese", "c", 0.2), _row("proto", "d", 1.0), _row("siamese", "d", 0.0),
            _row("proto", "e", 0.99), _row("proto", "f", nan), _row("siamese", "f", 0.9),
            _row("proto", "g", 0.9), _row("proto", "g", 0.9), _row("siamese", "g", 0.9)]
    got = {r["id"]: r["pred_plant"] for r in E.vote(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"a": 1, "b": 0, "c": 1, "d": 0, "e": 0, "f": 0, "g": 0}


def test_align_scores_missing_and_nan(spark):
    nan = float("nan")
    rows = [_row("proto", "a", 0.25), _row("siamese", "a", 0.5), _row("proto", "e", 0.99), _row("proto", "f", nan),
            _row("siamese", "f", 0.9)]
    got = {r["id"]: r["sum_plant"] for r in E.align_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"a": 0.75, "e": None, "f": None}


def test_multilabel_metrics_fixture(spark):
    truth = [[1, 0], [1, 1], [1, 0], [0, 1]]
    pred = [[1, 0], [0, 1], [0, 1], [0, 1]]
    flags = FLAG_COLUMNS[:2]
    rows = [(f"i{k}", *t, *p) for k, (t, p) in enumerate(zip(truth, pred))]
    df = spark.createDataFrame(rows, f"id string, {flags[0]} int, {flags[1]} int, p0 int, p1 int").withColumn(
        "g", F.lit(1))
    r = M.multilabel_metrics(df, [F.col("p0"), F.col("p1")], flags, ("g",)).first()
    assert (r["rows"], round(r["accuracy"], 6)) == (4, 0.625)
    assert [round(r[c], 6) for c in ("weighted_precision", "weighted_recall", "weighted_f1")] == [0.866667, 0.6, 0.62]
    swapped = M.multilabel_metrics(df.select("g", F.col("p0").alias(flags[0]), F.col("p1").alias(flags[1]),
                                             F.col(flags[0]).alias("p0"), F.col(flags[1]).alias("p1")),
                                   [F.col("p0"), F.col("p1")], flags, ("g",)).first()
    assert [round(swapped[c], 6) for c in ("weighted_precision", "weighted_recall", "weighted_f1")] == [
        0.833333, 0.75, 0.725]


def test_binary_metrics_zero_denominator(spark):
    rows = [("m", "a", 0.1, 0), ("m", "b", 0.2, 0)]
    df = spark.createDataFrame(rows, "model string, id string, plant double, plant_clean int")
    r = M.binary_metrics(df, ["plant"], ["plant_clean"]).first()
    assert (r["tp"], r["tn"], r["fp"], r["fn"], r["accuracy"]) == (0, 2, 0, 0, 1.0)
    assert r["precision"] is None and r["recall"] is None and r["f1"] is None


def test_log_loss_infinite_for_confident_miss(spark):
    rows = [("m", "a", 0.0, 1), ("m", "b", 0.5, 0)]
    df = spark.createDataFrame(rows, "model string, id string, plant double, plant_clean int")
    r = M.weighted_log_loss(df, ["plant"], ["plant_clean"]).first()
    assert r["cells"] == 2 and math.isinf(r["loss"])
