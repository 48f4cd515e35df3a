"""Exact deduplication by merging runs of text digests up a tree.

Every scan partition yields one run: its digests, each with the best document seen so far and a
count. Runs then meet in rounds. In each round a group of neighbouring runs is merged into one, keeping a
single entry per digest, until one run is left. A text that fills a third of the corpus costs
one entry per run and never gathers in one task. All steps are built-in aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetag.llm.frames import SPACE, free_name, saved

#: Runs merged into one in each round, and rounds; the scan feeds FAN_IN ** ROUNDS runs.
FAN_IN, ROUNDS = 16, 2


def text_digest(text_col: str):
    """SHA-256 of the text (NULL counts as empty) without its white space, in lower-case hex."""
    plain = F.translate(F.coalesce(F.col(text_col), F.lit("")), SPACE, "")
    return F.sha2(plain.cast("binary"), 256)


def _merge(runs: DataFrame) -> DataFrame:
    """One entry per run and digest. The size of the text is part of the key, so that a digest
    only ever stands for texts that also agree in length."""
    return runs.groupBy("run", "digest", "size").agg(F.min("best").alias("best"), F.sum("n").alias("n"))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find texts that are equal apart from white space.

    Returns one row per document: id, ``keep_id`` (of the document that stays: the one with the most
    characters in its original text, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256``. NULL texts count as empty. A NULL id stays only if no copy has an id. Rows that
    repeat both id and text count in ``group_size`` and share the verdict of their id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.unhex(text_digest(text_col)).alias("digest"),
            F.length(F.translate(text, SPACE, "")).alias("size"),
            F.length(text).alias("points"),
        ).withColumn("run", F.pmod(F.spark_partition_id(), F.lit(FAN_IN**ROUNDS))),
        "text-digests",
    )
    runs = _merge(rows.select(
        "run", "digest", "size",
        F.struct((-F.col("points")).alias("order"), F.col("id").isNull().alias("no_id"), "id").alias("best"),
        F.lit(1).cast("long").alias("n"),
    ))
    for _ in range(ROUNDS):
        runs = _merge(runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int")))
    groups = runs.select("digest", "size", F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"))
    return rows.join(groups, ["digest", "size"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts; its columns are unchanged.

    Of rows that repeat both id and text, one stays.
    """
    key = free_name(docs, "_copy")

    def entry(digest, id_):
        return F.concat_ws("/", digest, id_.cast("string"))  # a NULL id leaves the digest alone

    kept = group_copies(docs, id_col, text_col).where("kept")
    kept = kept.select(entry(F.col("text_sha256"), F.col("keep_id")).alias(key))
    marked = docs.withColumn(key, entry(text_digest(text_col), F.col(id_col)))
    return marked.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
