"""Stacking: a logistic meta-model per label over base-model scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storetag.functions.exprs import sigmoid, threshold, usable
from storetag.operators.ensemble import unique_model_rows
from storetag.operators.logistic import fit_logistic
from storetag.vocab import FLAG_COLUMNS, PRED_COLUMNS, SCORE_COLUMNS

COEF_SCHEMA = T.StructType([T.StructField("label", T.StringType()), T.StructField("feature", T.StringType()),
                            T.StructField("weight", T.DoubleType())])

# Weight of a single-model candidate: sigmoid(W (s - 0.5)) > 0.5 exactly when s > 0.5.
_PASS_THROUGH = 10.0


def complete_rows(features: DataFrame, models: Sequence[str]) -> DataFrame:
    """Stacking rows with every model's score present and not NaN."""
    ok = F.lit(True)
    for m in models:
        ok = ok & usable(f"score_{m}")
    return features.filter(ok)


def fit_stacker(features: DataFrame, holdout: DataFrame, models: Sequence[str],
                steps: int = 10, l2: float = 1e-4) -> DataFrame:
    """Fit sigmoid(b + w . scores) per label on 'train' ids; keep the best candidate on 'holdout' ids.

    Candidates are the coefficients after every Newton step and, for each base model,
    its own 0.5 threshold expressed as coefficients; the one with the highest holdout
    accuracy wins (earliest on ties), so the stacker never does worse on the holdout
    than the best single model.
    """
    spark = features.sparkSession
    cols = [f"score_{m}" for m in models]
    rows = complete_rows(features, models).join(holdout, "id", "inner").withColumn(
        "_held_out", (F.col("split") != "train").cast("int"))
    _, history = fit_logistic(rows, ["label"], cols, "target", "_held_out", steps=steps, l2=l2)
    best: dict = {}
    for step_hist in history:
        for (label,), (w, correct, n) in step_hist.items():
            acc = correct / n if n else 0.0
            if label not in best or acc > best[label][0]:
                best[label] = (acc, list(map(float, w)))
    single = rows.filter(F.col("_held_out") == 1).groupBy("label").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(threshold(c) == F.col("target")).alias(f"_c{i}") for i, c in enumerate(cols)]).collect()
    for r in single:
        for i in range(len(models)):
            acc = r[f"_c{i}"] / r["_n"] if r["_n"] else 0.0
            if acc > best.get(r["label"], (-1.0,))[0]:
                w = [0.0] * (len(models) + 1)
                w[0], w[i + 1] = -_PASS_THROUGH / 2, _PASS_THROUGH
                best[r["label"]] = (acc, w)
    out = [(label, feat, w) for label, (_, ws) in sorted(best.items())
           for feat, w in zip(["bias", *models], ws)]
    return spark.createDataFrame(out, COEF_SCHEMA)


def stack_predict(features: DataFrame, coefficients: DataFrame, models: Sequence[str]) -> DataFrame:
    """score = sigmoid(bias + sum of weight x score_model); pred = 1 when score > 0.5.

    The coefficient table has one row per (label, feature); pivoted it has one row per
    label, a bounded side for a broadcast join.
    """
    wide = coefficients.groupBy("label").pivot("feature", ["bias", *models]).agg(F.first("weight"))
    wide = wide.select("label", *[F.col(c).alias(f"_w_{c}") for c in ["bias", *models]])
    j = complete_rows(features, models).join(F.broadcast(wide), "label", "inner")
    z = F.col("_w_bias")
    for m in models:
        z = z + F.col(f"_w_{m}") * F.col(f"score_{m}")
    s = sigmoid(z)
    return j.select("id", "label", s.alias("score"), F.when(s > 0.5, 1).otherwise(0).cast("int").alias("pred"))


def stacked_vote(scores: DataFrame, coefficients: DataFrame, models: Sequence[str]) -> DataFrame:
    """The stacking model's nine flags for every id that any of ``models`` has exactly one row for.

    A flag is 0 where a model has no single row or no usable score for it, and for labels without
    coefficients. name and storetype come from the first model with a single row.
    """
    # one weight per label and feature
    weight = {(r["label"], r["feature"]): r["weight"] for r in coefficients.collect()}
    rows = unique_model_rows(scores, models).groupBy("id").agg(*[
        F.max(F.when(F.col("model") == m, F.struct("name", "storetype", *SCORE_COLUMNS))).alias(f"_m{i}")
        for i, m in enumerate(models)])

    def flag(label: str, score: str):
        if (label, "bias") not in weight:
            return F.lit(0)
        z, known = F.lit(weight[label, "bias"]), F.lit(True)
        for i, m in enumerate(models):
            s = F.col(f"_m{i}")[score]
            z, known = z + F.lit(weight[label, m]) * s, known & usable(s)
        return F.when(known & (sigmoid(z) > 0.5), 1).otherwise(0)

    first = F.coalesce(*[F.col(f"_m{i}") for i in range(len(models))])
    return rows.select("id", first["name"].alias("name"), first["storetype"].alias("storetype"),
                       *[flag(f, s).cast("int").alias(p) for f, s, p in zip(FLAG_COLUMNS, SCORE_COLUMNS, PRED_COLUMNS)])


def kfold_select(features: DataFrame, folds: DataFrame, models: Sequence[str],
                 settings: Sequence[float] = (1e-4, 1e-2, 1.0), steps: int = 6, n_folds: int = 5) -> DataFrame:
    """Choose the L2 strength of the stacker by k-fold cross-validation.

    Every (setting, held-out fold, label) is an independent fit, and all of them run in the same Newton
    passes over rows that are stored once; a row is evaluated in its own fold and learned from in the others.
    """
    spark = features.sparkSession
    cols = [f"score_{m}" for m in models]
    rows = complete_rows(features, models).join(folds, "id", "inner")
    setting_ids = list(range(len(settings)))
    fits = {(s, fold): fold for s in setting_ids for fold in range(1, n_folds + 1)}
    _, history = fit_logistic(rows, ["label"], cols, "target", "fold", steps=steps, l2=lambda g: float(settings[g[0]]), fits=fits)
    final = history[-1]
    per_fold: dict = {}
    for (setting, fold, _label), (_, correct, n) in final.items():
        c, t = per_fold.get((setting, fold), (0, 0))
        per_fold[(setting, fold)] = (c + correct, t + n)
    rows_out = []
    for s in setting_ids:
        accs = [c / t for (si, _), (c, t) in per_fold.items() if si == s and t]
        rows_out.append((s, float(settings[s]), len(accs), float(sum(accs) / len(accs)) if accs else None))
    best = max((r for r in rows_out if r[3] is not None), key=lambda r: (r[3], -r[0]), default=None)
    schema = "setting int, l2 double, folds int, mean_accuracy double, chosen boolean"
    return spark.createDataFrame([(*r, best is not None and r[0] == best[0]) for r in rows_out], schema)
