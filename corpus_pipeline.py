"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes the documents that the one before it kept and is written before the next one starts, so a
failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetag.llm import exact_dedup, language_id, mixing, sentencepiece_codec, simhash
from storetag.llm.jobs import DISTANCE, SHINGLE, TARGETS, tokenizer_file, document_kinds
from storetag.session import fresh_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones are in."""
    model = language_id.fit(docs, F.lit(True))
    return language_id.keep_known(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.drop_near_copies(docs, SHINGLE, DISTANCE)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out or repeat documents so that good, poor and toxic text reach their target shares."""
    return mixing.mix(docs, document_kinds(spark, data_dir), TARGETS, keep=docs.columns).repeated().select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return sentencepiece_codec.encode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the encoded documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
