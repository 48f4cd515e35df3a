"""Jobs over model outputs and hand labels: validation, voting, metrics, splits and stacking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetag.functions.exprs import not_blank, threshold
from storetag.operators import ensemble as E
from storetag.operators import metrics as M
from storetag.operators import profile as PR
from storetag.operators import quality as Q
from storetag.operators import sampling as S
from storetag.operators import prepare as P
from storetag.operators import stacking as ST
from storetag.plans.extract import candidate_rows, write_table
from storetag.operators.prepare import candidate_known_flags as known_flags
from storetag.session import fresh_path
from storetag.sources.tables import Tables
from storetag.vocab import FLAG_COLUMNS, PRED_COLUMNS, SCORE_COLUMNS


def vote_rows(spark: SparkSession, data_dir: str, models: Sequence[str] = E.DEFAULT_VOTERS) -> DataFrame:
    """The vote as a lazy plan (label columns renamed to the published names)."""
    return E.vote(Tables(spark, data_dir).model_scores, models)


def vote(spark: SparkSession, data_dir: str, models: Sequence[str] = E.DEFAULT_VOTERS,
         out: str | None = None) -> DataFrame:
    """Strict-majority vote of the base models, written as the vote table."""
    return write_table(vote_rows(spark, data_dir, models), out or fresh_path(spark, "vote"))


def align_scores(spark: SparkSession, data_dir: str, a: str = "proto", b: str = "siamese") -> DataFrame:
    return E.align_scores(Tables(spark, data_dir).model_scores, a, b)


def threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.threshold_scores(Tables(spark, data_dir).model_scores)


def _pairs(spark, data_dir):
    t = Tables(spark, data_dir)
    return E.score_pairs(t.model_scores, t.labeled_stores)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.binary_metrics(_pairs(spark, data_dir))


def multilabel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.model_multilabel_metrics(_pairs(spark, data_dir))


def weighted_log_loss(spark: SparkSession, data_dir: str, weights: Sequence[float] | None = None) -> DataFrame:
    return M.weighted_log_loss(_pairs(spark, data_dir), weights=weights)


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One threshold for all labels misses the rare ones, so each model and label gets its own."""
    return M.tune_thresholds(_pairs(spark, data_dir), split_holdout(spark, data_dir))


def model_metrics_by_storetype(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _pairs(spark, data_dir).withColumnRenamed("l_storetype", "_lst").drop("storetype") \
        .withColumnRenamed("_lst", "storetype")
    return M.accuracy_by(pairs, ["model", "storetype"], [threshold(c) for c in SCORE_COLUMNS])


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.model_agreement(Tables(spark, data_dir).model_scores)


def profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.profile_scores(Tables(spark, data_dir).model_scores)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and label, the positive rate of hand labels in each score decile."""
    return M.score_calibration(_pairs(spark, data_dir))


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of score columns per model, to see which labels a model confuses."""
    return PR.score_correlations(Tables(spark, data_dir).model_scores)


def vote_metrics(spark: SparkSession, data_dir: str, models: Sequence[str] = E.DEFAULT_VOTERS) -> DataFrame:
    """The vote's per-cell accuracy and weighted precision, recall and F1 against the hand labels."""
    t = Tables(spark, data_dir)
    lab = E.unique_labeled(t.labeled_stores).select("id", *FLAG_COLUMNS)
    pairs = E.vote(t.model_scores, models).join(lab, "id", "inner")
    return M.multilabel_metrics(pairs, [F.col(p) for p in PRED_COLUMNS], FLAG_COLUMNS, ())


def vote_vs_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, how many of the labels candidates are known to stock the vote finds."""
    known = known_flags(candidate_rows(spark, data_dir))
    return M.recall_against_known(vote_rows(spark, data_dir), known)


def validate_scores(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Problem (model, id) pairs of the model outputs; the rejected rows go to a quarantine table."""
    scores = Tables(spark, data_dir).model_scores
    problems = Q.validate_scores(scores)
    rejected = scores.join(problems.select("model", "id"), ["model", "id"], "left_semi")
    rejected.write.mode("overwrite").parquet(out or fresh_path(spark, "scores_quarantine"))
    return problems


def validate_labeled(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Problem ids of the hand labels; clean and quarantined rows are written as two tables."""
    labeled = Tables(spark, data_dir).labeled_stores
    problems = Q.validate_labeled(labeled)
    base = out or fresh_path(spark, "labeled_checked")
    labeled.join(problems.select("id"), "id", "left_anti").write.mode("overwrite").parquet(f"{base}/clean")
    labeled.join(problems.select("id"), "id", "left_semi").write.mode("overwrite").parquet(f"{base}/quarantine")
    return problems


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table as a lazy plan, for profiles that aggregate it directly."""
    t = Tables(spark, data_dir)
    return P.training_table(P.training_extract(t.store_skus, t.sku_labels, t.stores))


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per base model and candidate store type: candidate stores, how many the model scored
    (one counting row for the id) and their share, to spot gaps before voting."""
    t = Tables(spark, data_dir)
    cand = candidate_rows(spark, data_dir).select("id", "storetype").distinct()
    return E.candidate_coverage(cand, t.model_scores)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.label_counts(training_rows(spark, data_dir))


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.label_cooccurrence(training_rows(spark, data_dir))


def label_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.label_set_sizes(training_rows(spark, data_dir))


def storetype_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.storetype_label_rates(training_rows(spark, data_dir))


def split_train_valid_test(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Exact 80/10/10 split with seed 2023; train, valid and test are written as three tables."""
    split = S.split_train_valid_test(Tables(spark, data_dir).labeled_stores)
    base = out or fresh_path(spark, "labeled_split")
    split.write.mode("overwrite").partitionBy("split").parquet(base)
    back = spark.read.parquet(base)
    return back.select(*[c for c in split.columns])


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.split_holdout(Tables(spark, data_dir).labeled_stores)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.kfold_assign(Tables(spark, data_dir).labeled_stores)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' rows of the exact split with non-blank name and storetype."""
    split = S.split_train_valid_test(Tables(spark, data_dir).labeled_stores)
    return split.filter((F.col("split") == "train") & not_blank("name") & not_blank("storetype"))


def label_weights(spark: SparkSession, data_dir: str, denominator: float | None = None) -> DataFrame:
    return PR.label_weights(train_rows(spark, data_dir), denominator=denominator)


def support_and_query(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 2023) -> tuple[DataFrame, DataFrame]:
    """The few-shot support set and its query set (pool rows not drawn)."""
    labeled = Tables(spark, data_dir).labeled_stores
    support = S.support_sample(labeled, k, seed)
    return support, S.query_set(labeled, support)


def support_sample(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 2023,
                   out: str | None = None) -> DataFrame:
    """The support set; the query set is written beside it as a table."""
    support, query = support_and_query(spark, data_dir, k, seed)
    query.write.mode("overwrite").parquet(out or fresh_path(spark, "query_set"))
    return support


def support_prune(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 2023) -> DataFrame:
    return S.support_prune(S.support_sample(Tables(spark, data_dir).labeled_stores, k, seed), k)


def stack_features(spark: SparkSession, data_dir: str,
                   models: Sequence[str] = E.DEFAULT_STACK_MODELS) -> DataFrame:
    t = Tables(spark, data_dir)
    return E.stack_features(t.model_scores, t.labeled_stores, models)


def fit_stacker(spark: SparkSession, data_dir: str, models: Sequence[str] = E.DEFAULT_STACK_MODELS,
                out: str | None = None) -> DataFrame:
    """Stacking coefficients per label, saved as a model table and returned read back."""
    t = Tables(spark, data_dir)
    feats = E.stack_features(t.model_scores, t.labeled_stores, models)
    coef = ST.fit_stacker(feats, S.split_holdout(t.labeled_stores), models)
    return write_table(coef, out or fresh_path(spark, "stacker"))


def _coefficients(spark: SparkSession, data_dir: str, models: Sequence[str], saved: str | None) -> DataFrame:
    return spark.read.schema(ST.COEF_SCHEMA).parquet(saved) if saved else fit_stacker(spark, data_dir, models)


def stack_predict(spark: SparkSession, data_dir: str, models: Sequence[str] = E.DEFAULT_STACK_MODELS,
                  coefficients: str | None = None) -> DataFrame:
    """Scores and flags of every complete stacking row, by the coefficients saved at the path
    ``coefficients`` or fitted anew."""
    return ST.stack_predict(stack_features(spark, data_dir, models), _coefficients(spark, data_dir, models, coefficients), models)


def stacked_vote(spark: SparkSession, data_dir: str, models: Sequence[str] = E.DEFAULT_STACK_MODELS,
                 coefficients: str | None = None, out: str | None = None) -> DataFrame:
    """The nine published flags of every scored store by the stacking model, written as a table.

    The coefficients are read from the path ``coefficients`` or fitted anew and saved."""
    votes = ST.stacked_vote(Tables(spark, data_dir).model_scores, _coefficients(spark, data_dir, models, coefficients), models)
    return write_table(votes, out or fresh_path(spark, "stacked_vote"))


def model_store(spark: SparkSession, data_dir: str, models: Sequence[str] = E.DEFAULT_STACK_MODELS,
                coefficients: str | None = None) -> DataFrame:
    """Save given or freshly fitted stacking coefficients as a table and reload them in a new session."""
    path = fresh_path(spark, "stacker_store")
    write_table(_coefficients(spark, data_dir, models, coefficients), path)
    return spark.newSession().read.schema(ST.COEF_SCHEMA).parquet(path)


def kfold_select(spark: SparkSession, data_dir: str, models: Sequence[str] = E.DEFAULT_STACK_MODELS) -> DataFrame:
    t = Tables(spark, data_dir)
    feats = E.stack_features(t.model_scores, t.labeled_stores, models)
    return ST.kfold_select(feats, S.kfold_assign(t.labeled_stores), models)
