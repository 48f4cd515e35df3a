"""Scores learned from known positives alone.

A product that was never seen in a store may still be sold there, so a missing label is no evidence against it.
The model compares how often a feature (the store type, or a character of the name) occurs among the known positives of
a label with how often it occurs among all stores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetag.operators.text import text_tokens

#: Stores that a feature's rate is smoothed with.
PRIOR = 20.0
#: Weight of a character of the name against the store type; characters of a word repeat each other.
NAME_WEIGHT = 0.3


def _features() -> Column:
    name = F.transform(F.array_distinct(text_tokens("name")), lambda c: F.concat(F.lit("name="), c))
    return F.concat(F.array(F.concat(F.lit("type="), F.col("storetype"))), name)


def fit(stores: DataFrame, positives: DataFrame, labels: Sequence[str]) -> DataFrame:
    """The model table (``feature``, one weight per label) from all ``stores`` (id, name, storetype) and the known
    ``positives`` (id, one boolean per label). Feature '' holds the log-odds of an average store."""
    counts = [F.sum(F.coalesce(F.col(c), F.lit(False)).cast("long")).alias(c) for c in labels]
    known = stores.join(positives.select("id", *labels), "id", "left")
    base = known.agg(F.count("*").alias("n"), *counts).select(
        *[((F.coalesce(c, F.lit(0)) + 0.5) / (F.col("n") + 1)).alias(f"_{c}") for c in labels])
    seen = known.select(F.explode(_features()).alias("feature"), *labels).groupBy("feature").agg(F.count("*").alias("n"), *counts)
    scale = F.when(F.col("feature").startswith("name="), NAME_WEIGHT).otherwise(1.0)
    weights = seen.join(F.broadcast(base)).select("feature", *[  # one row of totals
        (scale * F.log((F.col(c) + PRIOR * F.col(f"_{c}")) / (F.col("n") + PRIOR) / F.col(f"_{c}"))).alias(c) for c in labels])
    return weights.union(base.select(F.lit(""), *[F.log(F.col(f"_{c}") / (1 - F.col(f"_{c}"))) for c in labels]))


def score(stores: DataFrame, model: DataFrame, labels: Sequence[str], labeled_share: float) -> DataFrame:
    """``stores`` (id, name, storetype) with one score in [0, 1] per label.

    ``labeled_share`` is the share of stores whose labels were looked at: the odds of being a known positive are
    divided by it. Each distinct name and store type is scored once.
    """
    pairs = stores.select("name", "storetype").distinct()
    found = pairs.withColumn("feature", F.explode(F.concat(_features(), F.array(F.lit(""))))).join(model, "feature")
    scores = found.groupBy("name", "storetype").agg(*[
        (1 / (1 + labeled_share * F.exp(-F.sum(c)))).alias(c) for c in labels])
    return stores.select("id", "name", "storetype").join(scores, ["name", "storetype"]).select("id", "name", "storetype", *labels)
