"""Combining several models' per-label scores: alignment, voting and stacking features.

Model outputs arrive as one long table ``(model, id, name, storetype, <nine scores>)``.
A model's row for an id counts only when that (model, id) pair occurs once; a model
with two rows for an id is treated as missing for it. Every combination below is a
single ``groupBy('id')`` whose groups hold at most a few rows per model, so no group
can grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetag.functions.exprs import threshold, usable
from storetag.vocab import FLAG_COLUMNS, PRED_COLUMNS, SCORE_COLUMNS

DEFAULT_VOTERS = ["proto", "siamese"]
DEFAULT_STACK_MODELS = ["proto", "matching", "siamese"]


def unique_model_rows(scores: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """Rows whose (model, id) pair occurs exactly once."""
    s = scores.filter(F.col("model").isin(list(models))) if models else scores
    others = [c for c in s.columns if c not in ("model", "id")]
    g = s.groupBy("model", "id").agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*others)).alias("_r"))
    return g.filter(F.col("_n") == 1).select("model", "id", "_r.*")


def standardize_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename a model's label columns to one vocabulary, by an explicit mapping."""
    return df.withColumnsRenamed(mapping)


def threshold_scores(scores: DataFrame, columns: Sequence[str] = SCORE_COLUMNS,
                     out: Sequence[str] = PRED_COLUMNS, t: float = 0.5) -> DataFrame:
    """0/1 flags, strictly above ``t``; NULL and NaN give 0. One row per input row."""
    return scores.select("model", "id", "name", "storetype",
                         *[threshold(c, t).alias(o) for c, o in zip(columns, out)])


def _per_model_counts(models: Sequence[str]):
    return [F.count_if(F.col("model") == m).alias(f"_n{i}") for i, m in enumerate(models)]


def vote(scores: DataFrame, models: Sequence[str] = DEFAULT_VOTERS,
         columns: Sequence[str] = SCORE_COLUMNS, out: Sequence[str] = PRED_COLUMNS) -> DataFrame:
    """Strict-majority vote of the listed models, one row per id present in any of them.

    pred_j is 1 when every model has exactly one row for the id with a usable score
    (not NULL, not NaN) for label j and the scores sum to more than m / 2; otherwise 0.
    name and storetype come from the first listed model that has a counting row.
    """
    m = len(models)
    s = scores.filter(F.col("model").isin(list(models)))
    aggs = _per_model_counts(models)
    aggs += [F.max(F.when(F.col("model") == mod, F.struct("name", "storetype"))).alias(f"_a{i}")
             for i, mod in enumerate(models)]
    for j, c in enumerate(columns):
        aggs += [F.sum(F.when(usable(c), F.col(c))).alias(f"_s{j}"), F.count_if(usable(c)).alias(f"_c{j}")]
    g = s.groupBy("id").agg(*aggs)
    each_once = F.lit(True)
    any_once = F.lit(False)
    for i in range(m):
        each_once = each_once & (F.col(f"_n{i}") == 1)
        any_once = any_once | (F.col(f"_n{i}") == 1)
    attrs = F.coalesce(*[F.when(F.col(f"_n{i}") == 1, F.col(f"_a{i}")) for i in range(m)])
    preds = [
        F.when(each_once & (F.col(f"_c{j}") == m) & (F.col(f"_s{j}") > F.lit(m / 2.0)), 1).otherwise(0)
        .cast("int").alias(o)
        for j, o in enumerate(out)
    ]
    return g.filter(any_once).select("id", attrs["name"].alias("name"), attrs["storetype"].alias("storetype"),
                                     *preds)


def align_scores(scores: DataFrame, a: str = "proto", b: str = "siamese",
                 columns: Sequence[str] = SCORE_COLUMNS) -> DataFrame:
    """Full outer alignment of two models by id, adding their scores label by label.

    sum_j is NULL when either model lacks a counting row for the id or its score is
    NULL or NaN.
    """
    s = scores.filter(F.col("model").isin(a, b))
    aggs = _per_model_counts([a, b])
    for j, c in enumerate(columns):
        aggs += [F.sum(F.when(usable(c), F.col(c))).alias(f"_s{j}"), F.count_if(usable(c)).alias(f"_c{j}")]
    g = s.groupBy("id").agg(*aggs)
    both = (F.col("_n0") == 1) & (F.col("_n1") == 1)
    return g.filter((F.col("_n0") == 1) | (F.col("_n1") == 1)).select(
        "id", *[F.when(both & (F.col(f"_c{j}") == 2), F.col(f"_s{j}")).alias(f"sum_{c}")
                for j, c in enumerate(columns)])


def unique_labeled(labeled: DataFrame) -> DataFrame:
    """Labeled ids that occur in exactly one distinct row, with that row.

    Rows are made distinct first (a shuffle on all columns, which spreads even a very
    common id), then counted per id with fixed-size aggregation buffers.
    """
    others = [c for c in labeled.columns if c != "id"]
    g = labeled.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*others)).alias("_r"))
    return g.filter(F.col("_n") == 1).select("id", "_r.*")


def score_pairs(scores: DataFrame, labeled: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """Counting model rows joined on id to labeled ids that occur in one distinct row.

    The labeled side keeps its own name and storetype as ``l_name`` and ``l_storetype``.
    """
    lab = unique_labeled(labeled).withColumnRenamed("name", "l_name").withColumnRenamed("storetype", "l_storetype")
    return unique_model_rows(scores, models).join(lab, "id", "inner")


def stack_features(scores: DataFrame, labeled: DataFrame, models: Sequence[str] = DEFAULT_STACK_MODELS,
                   columns: Sequence[str] = SCORE_COLUMNS, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """One row per (labeled id, label) with each model's score side by side and the true flag."""
    u = unique_model_rows(scores, models)
    wide = u.groupBy("id").agg(*[
        F.max(F.when(F.col("model") == mname, F.struct(*[F.col(c) for c in columns]))).alias(f"_m{i}")
        for i, mname in enumerate(models)
    ])
    lab = unique_labeled(labeled).select("id", *flags)
    j = lab.join(wide, "id", "left")
    cells = F.explode(F.array(*[
        F.struct(F.lit(f).alias("label"),
                 *[F.col(f"_m{i}")[c].alias(f"score_{mname}") for i, mname in enumerate(models)],
                 F.col(f).alias("target"))
        for f, c in zip(flags, columns)
    ])).alias("_c")
    return j.select("id", cells).select("id", "_c.*").filter(F.col("target").isin(0, 1))


def model_agreement(scores: DataFrame, columns: Sequence[str] = SCORE_COLUMNS) -> DataFrame:
    """How often two models give the same flag, per unordered model pair and label.

    A pair without a common id has zero cells and a NULL rate for every label.
    Each id has at most one counting row per model, so the self-join on id pairs a
    bounded number of rows per id (the number of model pairs).
    """
    u = unique_model_rows(scores).select("model", "id", *columns)
    a = u.select(F.col("model").alias("model_a"), "id", *[F.col(c).alias(f"a_{c}") for c in columns])
    b = u.select(F.col("model").alias("model_b"), "id", *[F.col(c).alias(f"b_{c}") for c in columns])
    pairs = a.join(b, "id").filter(F.col("model_a") < F.col("model_b"))
    aggs = []
    for c in columns:
        both = usable(f"a_{c}") & usable(f"b_{c}")
        aggs += [F.count_if(both).alias(f"_n_{c}"),
                 F.count_if(both & (threshold(f"a_{c}") == threshold(f"b_{c}"))).alias(f"_a_{c}")]
    # every pair of models, from one row that holds their names
    names = u.agg(F.collect_set("model").alias("_all")).select("_all", F.explode("_all").alias("model_a"))
    every = names.select("model_a", F.explode(F.filter("_all", lambda m: m > F.col("model_a"))).alias("model_b"))
    g = every.join(pairs.groupBy("model_a", "model_b").agg(*aggs), ["model_a", "model_b"], "left").fillna(0)
    return g.select("model_a", "model_b", F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(f"_n_{c}").cast("long").alias("cells"),
                 F.col(f"_a_{c}").cast("long").alias("agree"),
                 F.when(F.col(f"_n_{c}") > 0, F.col(f"_a_{c}") / F.col(f"_n_{c}")).alias("rate"))
        for c in columns
    ])).alias("_u")).select("model_a", "model_b", "_u.*")


def candidate_coverage(candidates: DataFrame, scores: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """Per model and store type: candidate stores, those the model scored, and the share.

    ``candidates`` holds (id, storetype) pairs; a store counts as scored when the model
    has exactly one row for its id. ``models`` defaults to the models present in
    ``scores`` (a short list).
    """
    if models is None:
        models = sorted(r["model"] for r in scores.select("model").distinct().collect())
    scored = unique_model_rows(scores, models).select("model", "id")
    hits = scored.groupBy("id").agg(*[F.max(F.when(F.col("model") == m, 1).otherwise(0)).alias(f"_h{i}")
                                      for i, m in enumerate(models)])
    g = candidates.join(hits, "id", "left").groupBy("storetype").agg(
        F.count(F.lit(1)).alias("_n"), *[F.coalesce(F.sum(f"_h{i}"), F.lit(0)).alias(f"_h{i}") for i in range(len(models))])
    if not models:
        return g.select(F.lit(None).cast("string").alias("model"), "storetype", F.col("_n").cast("long").alias(
            "candidates"), F.lit(0).cast("long").alias("scored"), F.lit(0.0).alias("share")).limit(0)
    return g.select("storetype", F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col("_n").cast("long").alias("candidates"),
                 F.col(f"_h{i}").cast("long").alias("scored"), (F.col(f"_h{i}") / F.col("_n")).alias("share"))
        for i, m in enumerate(models)])).alias("_u")).select("_u.model", "storetype", "_u.candidates", "_u.scored",
                                                              "_u.share")
