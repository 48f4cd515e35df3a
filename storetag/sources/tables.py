"""Declared schemas of the input tables and a reader that never infers types.

Every table is read with its declared schema, so an id such as ``007`` stays a
string and a column added upstream cannot silently shift the meaning of another.
Columns are selected by name, which lets the Parquet scan prune the rest.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storetag.vocab import FLAG_COLUMNS, PRED_COLUMNS, SCORE_COLUMNS

_S = T.StringType()
_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "stores": T.StructType(
        [T.StructField(c, _S) for c in ("id", "name", "appcode", "channeltype_new", "category1_new", "state", "city")]
        + [T.StructField("updated_at", _TS)]
    ),
    "sku_labels": T.StructType(
        [T.StructField(c, _S) for c in ("sku_code", "sku_name", "brand_name", "series_name", "drink_label")]
    ),
    "store_skus": T.StructType(
        [
            T.StructField("log_id", T.LongType()),
            T.StructField("store_id", _S),
            T.StructField("sku_code", _S),
            T.StructField("seen_at", _TS),
            T.StructField("loaded_at", _TS),
            T.StructField("source", _S),
        ]
    ),
    "store_categories": T.StructType(
        [
            T.StructField("store_id", _S),
            T.StructField("predict_category", _S),
            T.StructField("confidence", T.DoubleType()),
            T.StructField("labeled_at", _TS),
        ]
    ),
    "labeled_stores": T.StructType(
        [T.StructField(c, _S) for c in ("id", "name", "storetype")]
        + [T.StructField(c, T.IntegerType()) for c in FLAG_COLUMNS]
    ),
    "model_scores": T.StructType(
        [T.StructField(c, _S) for c in ("model", "id", "name", "storetype")]
        + [T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS]
    ),
    "lexicon": T.StructType([T.StructField("word", _S), T.StructField("kind", _S)]),
    "word_vectors": T.StructType(
        [T.StructField("word", _S), T.StructField("vector", T.ArrayType(T.FloatType()))]
    ),
    "published_labels": T.StructType(
        [T.StructField(c, _S) for c in ("id", "name", "storetype")]
        + [T.StructField(c, T.IntegerType()) for c in PRED_COLUMNS] + [T.StructField("published_at", _TS)]
    ),
    "token_vocab": T.StructType([T.StructField("token", _S), T.StructField("token_id", T.IntegerType())]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, schema: str | T.StructType, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where that path does not exist; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def read_lexicon_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Lexicon rows (word, kind) from one-word-per-line text files, one file or folder per kind.

    Lines are kept as read; ``operators.text.lexicon_load`` strips and deduplicates them.
    """
    from pyspark.sql import functions as F

    parts = [spark.read.text(path).select(F.col("value").alias("word"), F.lit(kind).alias("kind"))
             for kind, path in files.items()]
    if not parts:
        return spark.createDataFrame([], SCHEMAS["lexicon"])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
