"""Corpus jobs: each reads tables from a folder of Parquet tables and returns a DataFrame.

Tokenizer files are looked up in ``tokenizer_dir``, by default the folder named by the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetag.llm import exact_dedup, language_id, language_model, minhash, mixing, sentencepiece_codec, simhash, token_counts, token_store, topk, url_filter
from storetag.llm.frames import remainder
from storetag.session import fresh_path

#: Rules for web pages: what they say, and host and path they hold for.
URL_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
]
#: Sites of advertisers, betting, drug sellers and the like.
BLOCKED_SITES = [
    f"{name}.example.{end}"
    for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for end in ("com", "net", "org")
]
#: Shares of all tokens that each kind of document should have.
TARGETS = {"good": 0.9, "poor": 0.1, "toxic": 0.0}
CONTEXT_TOKENS = 2048
SHINGLE, DISTANCE = 3, 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors most similar to every hundredth one, for checking embeddings by eye."""
    return topk.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest measure accuracy."""
    docs = _table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 3) == 1
    model = language_id.fit(docs, ~held_out)
    found = language_id.identify(docs, model, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which web pages may be used, judged by their URLs."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES, BLOCKED_SITES)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it is longer than a model's context."""
    spec = tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode()
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), spec, CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints nearly agree."""
    return simhash.near_copies(_table(spark, data_dir, "documents"), SHINGLE, DISTANCE)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a language model learned from four fifths of the documents predicts each of them."""
    held_out = remainder("doc_id", 5) == 1
    scores = language_model.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return sentencepiece_codec.encode(docs, model).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "restored")


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as compressed token ids and return where each lies, read back from the files."""
    path = fresh_path(spark, "token-store")
    spec = tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode()
    token_store.write_store(_table(spark, data_dir, "documents"), path, spec, end_id=2)
    return token_store.read_store(spark, path, with_ids=False)


def document_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents by kind: toxic, else good or poor."""
    labels = _table(spark, data_dir, "labels")
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", kind.alias("domain"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document should appear so that good, poor and toxic text reach their target shares."""
    return mixing.mix(_table(spark, data_dir, "documents"), document_kinds(spark, data_dir), TARGETS).rates()


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal apart from white space, and which one stays."""
    return exact_dedup.group_copies(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word passages, and which one of each stays."""
    return minhash.similar_sets(_table(spark, data_dir, "documents"))
