"""Input validation: find rows that would corrupt training or combination, per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetag.functions.exprs import is_binary_flag, is_blank, usable
from storetag.vocab import FLAG_COLUMNS, SCORE_COLUMNS


def validate_scores(scores: DataFrame, columns: Sequence[str] = SCORE_COLUMNS) -> DataFrame:
    """(model, id) pairs that are repeated, have missing or out-of-range scores, or blank attributes."""
    bad = sum((F.when(usable(c) & (F.col(c) >= 0) & (F.col(c) <= 1), 0).otherwise(1) for c in columns), F.lit(0))
    g = scores.groupBy("model", "id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(bad).cast("int").alias("bad_scores"),
        F.max(is_blank("name") | is_blank("storetype")).alias("blank_attrs"))
    out = g.select("model", "id", (F.col("_n") > 1).alias("repeated"), "bad_scores", "blank_attrs")
    return out.filter(F.col("repeated") | (F.col("bad_scores") > 0) | F.col("blank_attrs"))


def validate_labeled(labeled: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Ids that are repeated, have conflicting or blank rows, or flags other than 0 or 1."""
    others = [c for c in labeled.columns if c != "id"]
    bad = sum((F.when(is_binary_flag(f), 0).otherwise(1) for f in flags), F.lit(0))
    g = labeled.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct(F.struct(*others)).alias("_d"),
        F.max(is_blank("name") | is_blank("storetype")).alias("blank_text"),
        F.sum(bad).cast("int").alias("bad_flags"))
    out = g.select("id", F.col("_n").cast("int").alias("copies"),
                   (F.col("_d") > 1).alias("conflicting"), "blank_text", "bad_flags")
    return out.filter((F.col("copies") > 1) | F.col("conflicting") | F.col("blank_text")
                      | (F.col("bad_flags") > 0))
