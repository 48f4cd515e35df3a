"""Text jobs over store names and hand-labeled names: cleaning, segmentation, encoding,
synonyms, word vectors and augmentation."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storetag.functions.exprs import not_blank
from storetag.operators import augment as A
from storetag.operators import neighbors as N
from storetag.operators import sampling as S
from storetag.operators import text as TX
from storetag.operators.ensemble import unique_labeled
from storetag.operators.keywords import type_keywords as type_words
from storetag.plans.extract import write_table
from storetag.session import checkpointed, fresh_path
from storetag.sources.tables import Tables
from storetag.vocab import FLAG_COLUMNS


def lexicon_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.lexicon_load(Tables(spark, data_dir).lexicon)


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    st = Tables(spark, data_dir).stores
    return st.select("id", "name", TX.clean_text("name").alias("clean_name"))


def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    words, _ = TX.dictionary_words(t.lexicon)
    return t.stores.select("id", TX.segment(TX.clean_text("name"), words).alias("tokens"))


def strip_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    words, stops = TX.dictionary_words(t.lexicon)
    toks = TX.segment(TX.clean_text("name"), words)
    return t.stores.select("id", TX.strip_stop_words(toks, stops).alias("words"))


def type_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of store names that tell store types apart, as a base for keyword lists."""
    t = Tables(spark, data_dir)
    words, stops = TX.dictionary_words(t.lexicon)
    text = TX.strip_stop_words(TX.segment(TX.clean_text("name"), words), stops)
    stores = t.stores.filter(not_blank("category1_new")).select(
        F.col("category1_new").alias("storetype"), F.array_distinct(F.array_remove(TX.words_of(text), "")).alias("words"))
    return type_words(stores.filter(F.size("words") > 0))


def encode_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    pairs = t.labeled_stores.filter(not_blank("name") & not_blank("storetype")).select("name", "storetype").distinct()
    return TX.encode_pairs(pairs, t.token_vocab)


def similar_words(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return N.similar_words(Tables(spark, data_dir).word_vectors, k)


def fit_word_vectors(spark: SparkSession, data_dir: str, dim: int = 32, min_count: int = 5,
                     seed: int = 2023, rows_per_task: int = 5_000, out: str | None = None) -> DataFrame:
    """Word2Vec vectors of the tokens of segmented store names, saved as a table."""
    t = Tables(spark, data_dir)
    words, _ = TX.dictionary_words(t.lexicon)
    corpus = t.stores.select(TX.segment(TX.clean_text("name"), words).alias("tokens")).filter(
        F.col("tokens").isNotNull() & (F.size("tokens") > 0))
    # partitions train in parallel and are merged by MLlib; their number follows the corpus, not the cluster
    parts = -(-corpus.count() // rows_per_task) or 1
    model = Word2Vec(vectorSize=dim, minCount=min_count, seed=seed, inputCol="tokens", outputCol="_v",
                     maxIter=1, windowSize=3, numPartitions=parts).fit(corpus)
    vecs = model.getVectors().select("word", vector_to_array("vector").alias("vector"))
    return write_table(vecs, out or fresh_path(spark, "word_vectors_fitted"))


def augmentation_input(spark: SparkSession, data_dir: str, with_synonyms: bool = True) -> DataFrame:
    """Labeled rows with a non-blank name whose id occurs in one distinct row, with their
    name's words (cleaned, segmented, stop words removed) and, optionally, synonyms."""
    t = Tables(spark, data_dir)
    words, stops = TX.dictionary_words(t.lexicon)
    lab = unique_labeled(t.labeled_stores).filter(not_blank("name"))
    text = TX.strip_stop_words(TX.segment(TX.clean_text("name"), words), stops)
    rows = lab.withColumn("words", TX.words_of(text))
    if not with_synonyms:
        return rows
    syn = checkpointed(N.synonyms_table(N.similar_words(t.word_vectors)))
    return A.attach_synonyms(rows, syn)


def _variants(rows: DataFrame, make, v: int) -> DataFrame:
    ex = rows.withColumn("variant", F.explode(F.sequence(F.lit(1), F.lit(v))))
    return ex.select("id", F.col("variant").cast("int"), make(F.col("words"), F.col("id"), F.col("variant"))
                     .alias("words"))


def random_swap(spark: SparkSession, data_dir: str, variants: int = 3, seed: int = 2023,
                alpha: float = 0.1) -> DataFrame:
    rows = augmentation_input(spark, data_dir, with_synonyms=False)
    return _variants(rows, lambda w, k, v: A.random_swap(w, k, v, seed, alpha), variants)


def synonym_replace(spark: SparkSession, data_dir: str, variants: int = 3, seed: int = 2023,
                    alpha: float = 0.1) -> DataFrame:
    rows = augmentation_input(spark, data_dir)
    return _variants(rows, lambda w, k, v: A.synonym_replace(w, F.col("syns"), k, v, seed, alpha), variants)


def synonym_insert(spark: SparkSession, data_dir: str, variants: int = 3, seed: int = 2023,
                   alpha: float = 0.1) -> DataFrame:
    rows = augmentation_input(spark, data_dir)
    return _variants(rows, lambda w, k, v: A.synonym_insert(w, F.col("syns"), k, v, seed, alpha), variants)


AUGMENT_CARRY = ["storetype", *FLAG_COLUMNS]


def _augmented(rows: DataFrame, num_aug: float, seed: int) -> DataFrame:
    out = A.augment(rows, num_aug=num_aug, seed=seed, carry=AUGMENT_CARRY)
    return out.select("id", "variant", "is_original", F.array_join("words", " ").alias("text"), *AUGMENT_CARRY)


def augment_text(spark: SparkSession, data_dir: str, num_aug: float = 9, seed: int = 2023) -> DataFrame:
    return _augmented(augmentation_input(spark, data_dir), num_aug, seed)


def augment_training_set(spark: SparkSession, data_dir: str, num_aug: float = 9, seed: int = 2023,
                         out: str | None = None) -> DataFrame:
    """Augmented train rows plus every valid and test row, written as a table.

    Held-out rows are never augmented; several distinct rows of one id are told apart by ``variant``.
    """
    t = Tables(spark, data_dir)
    split = S.split_train_valid_test(t.labeled_stores)
    in_train = split.filter(F.col("split") == "train").select("id").distinct()
    train = _augmented(augmentation_input(spark, data_dir).join(in_train, "id", "left_semi"), num_aug, seed).withColumn(
        "split", F.lit("train"))
    words, stops = TX.dictionary_words(t.lexicon)
    text = TX.strip_stop_words(TX.segment(TX.clean_text("name"), words), stops)
    order = [F.asc_nulls_first(c) for c in ("name", "storetype", *FLAG_COLUMNS)]
    number = F.row_number().over(Window.partitionBy("id").orderBy(*order)) - 1
    held = split.filter(F.col("split") != "train").select(
        "id", number.alias("variant"), F.lit(True).alias("is_original"), F.array_join(TX.words_of(text), " ").alias("text"),
        *AUGMENT_CARRY, "split")
    both = train.unionByName(held).select("id", "variant", "is_original", "text", "storetype", "split", *FLAG_COLUMNS)
    return write_table(both, out or fresh_path(spark, "augmented_training_set"))


def similar_words_approx(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return N.similar_words_approx(Tables(spark, data_dir).word_vectors, k)
