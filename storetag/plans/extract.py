"""Extract jobs: training rows, scoring candidates and their data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storetag.operators import prepare as P
from storetag.session import fresh_path
from storetag.sources.tables import Tables
from storetag.vocab import FLAG_COLUMNS, LABELS


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return it read back (which also cuts its lineage)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def training_extract(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct store x labeled-SKU rows, written as a table."""
    t = Tables(spark, data_dir)
    ext = P.training_extract(t.store_skus, t.sku_labels, t.stores)
    return write_table(ext, out or fresh_path(spark, "training_extract"))


def training_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One multi-hot label row per store, written as a table; the extract feeds it directly.

    Beside the table (``<out>_report``) it writes the positives per label, computed from
    the written table, and the row counts of each building stage, counted while it is written.
    """
    from storetag.operators.profile import label_counts

    t = Tables(spark, data_dir)
    ext = P.training_extract(t.store_skus, t.sku_labels, t.stores)
    path = out or fresh_path(spark, "training_table")
    stages = Observation("stages")
    table = write_table(P.training_table(ext, stages), path)
    label_counts(table).coalesce(1).write.mode("overwrite").parquet(f"{path}_report/positives")
    counts = spark.createDataFrame(list(stages.get.items()), "stage string, rows long")
    counts.coalesce(1).write.mode("overwrite").parquet(f"{path}_report/stages")
    return table


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.stage_counts(P.training_extract(t.store_skus, t.sku_labels, t.stores))


def candidate_extract(spark: SparkSession, data_dir: str, out: str | None = None,
                      rows_per_file: int = 1_000_000) -> DataFrame:
    """Candidate rows exported in files of at most ``rows_per_file`` rows, read back from all parts."""
    t = Tables(spark, data_dir)
    ext = P.candidate_extract(t.stores, t.store_categories, t.store_skus, t.sku_labels)
    path = out or fresh_path(spark, "candidate_extract")
    ext.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.parquet(path)


def candidate_table(spark: SparkSession, data_dir: str, use_fallback: bool = False,
                    out: str | None = None) -> DataFrame:
    """Deduplicated scoring rows built from every part file of the candidate export."""
    exported = candidate_extract(spark, data_dir)
    return write_table(P.candidate_table(exported, use_fallback), out or fresh_path(spark, "candidate_table"))


def candidate_rows(spark: SparkSession, data_dir: str, use_fallback: bool = False) -> DataFrame:
    """The candidate table as a lazy plan, for jobs that consume it directly."""
    t = Tables(spark, data_dir)
    return P.candidate_table(P.candidate_extract(t.stores, t.store_categories, t.store_skus, t.sku_labels),
                             use_fallback)


def candidate_known_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.candidate_known_flags(candidate_rows(spark, data_dir))


def fill_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.fill_missing_category(t.stores, t.store_categories)


def stock_orphans(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine unknown-store or unknown-SKU stock rows to their own table."""
    t = Tables(spark, data_dir)
    return write_table(P.stock_orphans(t.store_skus, t.stores, t.sku_labels),
                       out or fresh_path(spark, "stock_orphans"))


def sku_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sku_label_conflicts(Tables(spark, data_dir).sku_labels)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return P.preview(Tables(spark, data_dir).stores, "id", n)


def find_name_pattern(spark: SparkSession, data_dir: str, pattern: str = "茶|咖啡",
                      storetype: str = "奶茶店") -> DataFrame:
    return P.find_name_pattern(Tables(spark, data_dir).stores, pattern, storetype)
