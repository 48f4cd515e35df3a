"""Prototype-model jobs: encode and embed store names, fit, select, evaluate and score."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetag.functions.exprs import not_blank
from storetag.operators import proto as PM
from storetag.operators import sampling as S
from storetag.operators import text as TX
from storetag.operators import token_vectors as TV
from storetag.operators.metrics import all_binary, cell_log_loss, multilabel_metrics
from storetag.operators.profile import label_weights
from storetag.plans.extract import candidate_rows, write_table
from storetag.session import checkpointed, fresh_path
from storetag.sources.tables import Tables
from storetag.vocab import FLAG_COLUMNS, PRED_COLUMNS, SCORE_COLUMNS

ENCODER_DIM = 32
ENCODER_SEED = 7
SCORE_NAMES = [f"s_{c}" for c in SCORE_COLUMNS]


class Encoder:
    """Pair encoding plus a frozen encoder, configured from a token vocabulary.

    The built-in encoder needs ``vectors``, as learned by ``learned_encoder`` and saved with every model. ``encode_fn`` plugs in
    another frozen encoder (ids of shape (n, 14) to 14 x dim features), such as a wrapped pretrained model; the
    same one must then be passed when scoring with the fitted model.
    """

    def __init__(self, token_vocab: DataFrame, vectors: np.ndarray | None = None, encode_fn=None):
        self.token_vocab, self.vectors = token_vocab, vectors
        _, special = TX.vocab_table(token_vocab)
        pad, sep = special[TX.PAD], special[TX.SEP]
        if vectors is None and encode_fn is None:
            raise ValueError("an encoder needs token vectors or encode_fn")
        self.encode_fn = encode_fn or (lambda ids: PM.encode_batch(ids, vectors, pad, sep))

    def features(self, df: DataFrame, name: str = "name", storetype: str = "storetype") -> DataFrame:
        return PM.embed(TX.encode_pairs(df, self.token_vocab, name, storetype), "input_ids", self.encode_fn)


def learned_encoder(spark: SparkSession, data_dir: str, dim: int = ENCODER_DIM, seed: int = ENCODER_SEED) -> Encoder:
    """The built-in encoder with token vectors learned from the names and types of all stores."""
    t = Tables(spark, data_dir)
    pairs = t.stores.filter(not_blank("name") & not_blank("category1_new")).select("name", F.col("category1_new").alias("storetype"))
    _, ids = TX.vocab_table(t.token_vocab)
    size = max(ids.values()) + 1
    special = [ids[k] for k in (TX.PAD, TX.UNK, TX.CLS, TX.SEP)]
    encoded = checkpointed(TX.encode_pairs(pairs.distinct(), t.token_vocab).select("input_ids"))
    counts = checkpointed(TV.cooccurrence(encoded, size, ids[TX.SEP], special))
    return Encoder(t.token_vocab, TV.token_vectors(counts, size, dim, seed))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labeled rows usable for the model: non-blank name and storetype, flags all 0 or 1."""
    split = S.split_train_valid_test(Tables(spark, data_dir).labeled_stores)
    return split.filter(not_blank("name") & not_blank("storetype") & all_binary(FLAG_COLUMNS))


def _training_weights(rows: DataFrame) -> list[float]:
    w = {r["flag"]: r["weight"] for r in label_weights(rows.filter(F.col("split") == "train")).collect()}
    return [float(w.get(f) or 0.0) for f in FLAG_COLUMNS]


def fit_and_save(spark: SparkSession, data_dir: str, path: str, epochs: int = 20, lr: float = 2e-4,
                 encoder: Encoder | None = None) -> DataFrame:
    """Fit the prototype model on 'train', select on 'valid', save parameters and history."""
    t = Tables(spark, data_dir)
    enc = encoder or learned_encoder(spark, data_dir)
    rows = model_rows(spark, data_dir)
    # the same weights as the label_weights job: over all training rows, also those not usable for the model
    weights = _training_weights(S.split_train_valid_test(t.labeled_stores))
    data = enc.features(rows.filter(F.col("split").isin("train", "valid"))).select(
        "id", "features", F.array(*FLAG_COLUMNS).alias("labels"), (F.col("split") == "train").alias("is_train"))
    best, history = PM.fit(data, weights, epochs=epochs, lr=lr)
    if enc.vectors is not None:
        best["E"] = enc.vectors
    meta = {f"weight_{i}": w for i, w in enumerate(weights)}
    spark.createDataFrame(PM.params_to_rows(best, meta), PM.MODEL_SCHEMA).coalesce(1).write.mode(
        "overwrite").parquet(f"{path}/params")
    hist = spark.createDataFrame(history, "epoch int, train_loss double, valid_accuracy double, valid_f1 double")
    hist.coalesce(1).write.mode("overwrite").parquet(f"{path}/history")
    return spark.read.parquet(f"{path}/history")


def load_model(spark: SparkSession, path: str) -> tuple[dict, dict]:
    rows = spark.read.schema(PM.MODEL_SCHEMA).parquet(f"{path}/params").collect()
    return PM.rows_to_params(rows)


def fit_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the prototype model on the current tables; returns the path it is saved at."""
    path = fresh_path(spark, "prototype_model")
    fit_and_save(spark, data_dir, path)
    return path


def fit_prototype_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch history of a fresh fit; the best epoch's parameters are saved as a model table."""
    return spark.read.parquet(f"{fit_model(spark, data_dir)}/history")


def select_best_epoch_from(history: DataFrame) -> DataFrame:
    """The epoch with the highest validation accuracy, the earliest on ties; NaN never wins."""
    ok = history.filter(F.col("valid_accuracy").isNotNull() & ~F.isnan("valid_accuracy"))
    return ok.orderBy(F.col("valid_accuracy").desc(), F.col("epoch").asc()).limit(1).select("epoch", "valid_accuracy")


def select_best_epoch(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The best epoch of the model saved at ``model_path``, or of a fresh fit."""
    path = model_path or fit_model(spark, data_dir)
    return select_best_epoch_from(spark.read.parquet(f"{path}/history"))


def scores_of(df: DataFrame, spark: SparkSession, data_dir: str, path: str | None = None,
              encoder: Encoder | None = None) -> DataFrame:
    """Add the nine model scores (s_*) and flags (pred_*) to rows with name and storetype."""
    path = path or fit_model(spark, data_dir)
    p, _ = load_model(spark, path)
    enc = encoder or Encoder(Tables(spark, data_dir).token_vocab, p.pop("E", None))
    feats = enc.features(df)
    scored = feats.withColumn("_s", PM.score_column("features", p))
    return scored.select(
        *df.columns, *[F.col("_s")[j].alias(s) for j, s in enumerate(SCORE_NAMES)],
        *[F.when(F.col("_s")[j] > 0.5, 1).otherwise(0).cast("int").alias(pc) for j, pc in enumerate(PRED_COLUMNS)])


def candidates_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per candidate id with non-blank name and storetype, taking its smallest (name, storetype)."""
    cand = candidate_rows(spark, data_dir).filter((F.col("name") != "") & (F.col("storetype") != ""))
    g = cand.groupBy("id").agg(F.min(F.struct("name", "storetype")).alias("_m"))
    return g.select("id", "_m.name", "_m.storetype")


def batch_predict(spark: SparkSession, data_dir: str, out: str | None = None,
                  model_path: str | None = None) -> DataFrame:
    """Score every candidate store once with the model saved at ``model_path``, or with a fresh fit;
    the score table is written."""
    path = model_path or fit_model(spark, data_dir)
    scored = scores_of(candidates_to_score(spark, data_dir), spark, data_dir, path)
    return write_table(scored, out or fresh_path(spark, "candidate_scores"))


def evaluate_model(spark: SparkSession, data_dir: str, out: str | None = None,
                   model_path: str | None = None) -> DataFrame:
    """Loss and metrics on the whole test split of the model saved at ``model_path``, or of a fresh fit;
    test predictions are written."""
    path = model_path or fit_model(spark, data_dir)
    _, meta = load_model(spark, path)
    weights = [meta.get(f"weight_{i}", 1.0) for i in range(len(FLAG_COLUMNS))]
    test = model_rows(spark, data_dir).filter(F.col("split") == "test")
    scored = write_table(scores_of(test, spark, data_dir, path), out or fresh_path(spark, "test_predictions"))
    loss_cells = sum((cell_log_loss(F.col(s), F.col(f), F.lit(float(w)))
                      for s, f, w in zip(SCORE_NAMES, FLAG_COLUMNS, weights)), F.lit(0.0))
    loss = scored.agg(F.count(F.lit(1)).alias("_n"), F.sum(loss_cells).alias("_l"))
    metrics = multilabel_metrics(scored.withColumn("_g", F.lit(0)), [F.col(p) for p in PRED_COLUMNS],
                                 FLAG_COLUMNS, ("_g",))
    j = metrics.join(loss.withColumn("_g", F.lit(0)), "_g", "right")
    return j.select(F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.when(F.col("_n") > 0, F.col("_l") / (F.col("_n") * len(FLAG_COLUMNS))).alias("loss"),
                    "accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def embed_names(spark: SparkSession, data_dir: str, encoder: Encoder | None = None) -> DataFrame:
    """Frozen-encoder features of each distinct non-blank (name, storetype) of the hand labels."""
    rows = Tables(spark, data_dir).labeled_stores.filter(not_blank("name") & not_blank("storetype"))
    encoder = encoder or learned_encoder(spark, data_dir)
    return encoder.features(rows.select("name", "storetype").distinct()).select("name", "storetype", "features")


def project_features(spark: SparkSession, data_dir: str, model_path: str | None = None,
                     encoder: Encoder | None = None) -> DataFrame:
    """Encoder features mapped by the projection of a saved or freshly fitted model to 128 values per pair."""
    p, _ = load_model(spark, model_path or fit_model(spark, data_dir))
    encoder = encoder or Encoder(Tables(spark, data_dir).token_vocab, p.get("E"))
    emb = embed_names(spark, data_dir, encoder)
    return emb.select("name", "storetype", PM.project_column("features", p["W"], p["b"]).alias("projected"))


def score_head(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Scores of the labeled stores: normalised prototype distances, mixed and squashed per label."""
    rows = model_rows(spark, data_dir).select("id", "name", "storetype", "split")
    return scores_of(rows, spark, data_dir, model_path).drop(*PRED_COLUMNS)


def prototype_distances(spark: SparkSession, data_dir: str, dim: int = 32) -> DataFrame:
    """Distance of every word vector to each lexicon kind's prototype (mean vector of its words)."""
    t = Tables(spark, data_dir)
    pts = t.word_vectors.filter(F.col("vector").isNotNull() & (F.size("vector") == dim)).select(
        "word", F.col("vector").cast("array<double>").alias("v"))
    members = TX.lexicon_load(t.lexicon).join(pts, "word")
    per_dim = members.select("kind", F.posexplode("v").alias("i", "x")).groupBy("kind", "i").agg(F.avg("x").alias("m"))
    protos = per_dim.groupBy("kind").agg(F.array_sort(F.collect_list(F.struct("i", "m"))).alias("_p"))
    # one row holds the prototypes of all kinds, of which a lexicon has a handful
    table = protos.agg(F.collect_list(F.struct("kind", F.col("_p.m").alias("p"))).alias("_all"))
    squares = F.zip_with("v", "_k.p", lambda a, b: (a - b) * (a - b))
    return pts.join(F.broadcast(table)).select("word", "v", F.explode("_all").alias("_k")).select(
        "word", "_k.kind", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("distance"))
