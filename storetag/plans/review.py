"""Review jobs: what changed since the last publication, and which stores to label next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storetag.operators import review as R
from storetag.plans.ensemble import vote_rows
from storetag.sources.tables import Tables


def store_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores whose type differs from their latest prediction may carry stale labels."""
    t = Tables(spark, data_dir)
    return R.store_type_drift(t.stores, t.store_categories)


def store_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fresh vote against the last published run, to review churn before publishing."""
    return R.label_drift(vote_rows(spark, data_dir), R.latest_run(Tables(spark, data_dir).published_labels))


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when each store has had its published labels."""
    return R.label_history(Tables(spark, data_dir).published_labels)


def labeling_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which people should label stores."""
    t = Tables(spark, data_dir)
    return R.labeling_queue(t.model_scores, t.labeled_stores)


def contradicted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zeros in hand-labeled stores that observed stock contradicts, for people to correct before training."""
    t = Tables(spark, data_dir)
    return R.contradicted_labels(t.labeled_stores, t.store_skus, t.sku_labels)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stores sell each drink category per city, per state and in total, for every publication run."""
    t = Tables(spark, data_dir)
    return R.label_coverage(t.published_labels, t.stores)


def backtest_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every publication run against the stock recorded after it."""
    t = Tables(spark, data_dir)
    return R.backtest(t.published_labels, t.store_skus, t.sku_labels)
