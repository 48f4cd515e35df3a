"""Streaming versions of the stock-log jobs.

The stock log is read as a file stream. Every micro-batch is reduced to one row per store
and product before it is joined, so a product that fills a tenth of the log is no hot key, and its
result is written by ``foreachBatch`` to a folder named after its batch id with overwrite
semantics. A batch replayed after a failure therefore replaces its own output instead
of adding to it; together with the checkpointed offsets this gives exactly-once results across
stops and restarts. The folders' results are merged when the stream has caught up.

Only deduplication keeps state: every log id seen, since late rows count fully. It is held by
RocksDB on disk, not in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storetag.functions.exprs import blank_to_empty, not_blank
from storetag.operators.prepare import flag_columns, label_set, stocked_pairs
from storetag.sources.tables import SCHEMAS
from storetag.vocab import LABELS

BATCH_COL = "_batch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def stock_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stock log as a stream of files, with its declared schema."""
    r = spark.readStream.schema(SCHEMAS["store_skus"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: each micro-batch goes to its own folder, overwritten on replay."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/{BATCH_COL}={batch_id}")
    return write


def run_to_end(stream: DataFrame, out: str, checkpoint: str,
               per_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as the source allows), then stop.

    ``per_batch`` turns each micro-batch into the rows to write."""
    spark, write = stream.sparkSession, batch_writer(out)
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        q = (stream.writeStream.outputMode("append").foreachBatch(lambda batch, i: write(per_batch(batch), i))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
    return q


def latest_by_key(spark: SparkSession, out: str, key: Sequence[str]) -> DataFrame:
    """Current rows of an update-mode output: per key, the row of the latest batch."""
    changes = spark.read.parquet(out)
    others = [c for c in changes.columns if c not in (*key, BATCH_COL)]
    g = changes.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(BATCH_COL)).alias("_r"))
    return g.select(*key, "_r.*")


STORE_KEY = ["id", "name", "appcode", "storetype"]


def stocked_labels(batch: DataFrame, sku_labels: DataFrame, stores: DataFrame) -> DataFrame:
    """Label sets of the stores observed in one micro-batch."""
    skus = sku_labels.filter(F.col("sku_name").isNotNull()).select("sku_code", "drink_label").distinct()
    st = stores.select(F.col("id").alias("store_id"), "name", "appcode", "category1_new")
    j = stocked_pairs(batch).join(skus, "sku_code").join(st, "store_id")
    base = j.select(
        blank_to_empty("store_id").alias("id"), blank_to_empty("name").alias("name"),
        blank_to_empty("appcode").alias("appcode"), blank_to_empty("category1_new").alias("storetype"),
        blank_to_empty("drink_label").alias("drink_label"),
    ).filter(F.col("storetype") != "")
    return base.groupBy(*STORE_KEY).agg(label_set().alias("drink_label"))


def merged_training_table(batches: DataFrame) -> DataFrame:
    """One multi-hot row per store from the label sets of all micro-batches."""
    merged = batches.groupBy(*STORE_KEY).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("drink_label")))).alias("drink_label"))
    return merged.select(
        *STORE_KEY, "drink_label", *flag_columns(),
        F.array(*[F.coalesce(F.array_contains("drink_label", F.lit(v)), F.lit(False)).cast("int") for v in LABELS])
        .alias("labels_token"))


def observed_labels(batch: DataFrame, sku_labels: DataFrame) -> DataFrame:
    """Per store and label: first and last seen_at and number of the observations in one micro-batch."""
    skus = sku_labels.filter(F.col("sku_name").isNotNull() & not_blank("drink_label")).select(
        "sku_code", "drink_label").distinct()
    pairs = batch.groupBy("store_id", "sku_code").agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"))
    return merged_observations(pairs.join(skus, "sku_code"))


def merged_observations(parts: DataFrame) -> DataFrame:
    return parts.groupBy("store_id", "drink_label").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("observations").alias("observations"))


def deduplicated(stock: DataFrame) -> DataFrame:
    """Each log_id once, whatever the arrival order; state keeps every log_id seen."""
    return stock.dropDuplicates(["log_id"]).select("log_id", "store_id", "sku_code", "seen_at", "loaded_at", "source")
