"""Profiles of training tables and model outputs: counts, rates and score spreads.

Each profile is one aggregation pass (partial aggregates combine map-side), followed
by an unpivot of the single wide result row into a long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storetag.functions.ranking import exact_median
from storetag.vocab import FLAG_COLUMNS, LABELS, SCORE_COLUMNS


def _unpivot_row(agg_row: DataFrame, structs) -> DataFrame:
    return agg_row.select(F.explode(F.array(*structs)).alias("_u")).select("_u.*")


def label_counts(table: DataFrame, flags: list[str] = FLAG_COLUMNS, labels: list[str] = LABELS) -> DataFrame:
    """Positive rows per label, all labels present."""
    agg = table.agg(*[F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in flags])
    return _unpivot_row(agg, [
        F.struct(F.lit(i).cast("int").alias("position"), F.lit(lab).alias("label"), F.lit(f).alias("flag"),
                 F.col(f).alias("positives"))
        for i, (lab, f) in enumerate(zip(labels, flags))
    ])


def label_weights(rows: DataFrame, flags: list[str] = FLAG_COLUMNS, denominator: float | None = None) -> DataFrame:
    """Per flag: rows with flag 1 divided by all rows (or by ``denominator``)."""
    agg = rows.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(f) == 1).alias(f) for f in flags])
    denom = F.lit(float(denominator)) if denominator is not None else F.col("_rows").cast("double")
    return _unpivot_row(agg, [
        F.struct(F.lit(f).alias("flag"), F.col("_rows").cast("long").alias("rows"),
                 F.when(denom != 0, F.col(f) / denom).alias("weight"))
        for f in flags
    ])


def label_cooccurrence(table: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Stores carrying both labels of every pair (a <= b in vocabulary order), with their share."""
    pairs = [(a, b) for i, a in enumerate(flags) for b in flags[i:]]
    agg = table.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if((F.col(a) == 1) & (F.col(b) == 1)).alias(f"{a}__{b}") for a, b in pairs],
    )
    return _unpivot_row(agg, [
        F.struct(F.lit(a).alias("label_a"), F.lit(b).alias("label_b"),
                 F.col(f"{a}__{b}").cast("long").alias("stores"),
                 F.when(F.col("_rows") > 0, F.col(f"{a}__{b}") / F.col("_rows")).alias("share"))
        for a, b in pairs
    ])


def label_set_sizes(table: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """How many rows carry 0, 1, ... 9 vocabulary labels, with their share of all rows."""
    n = sum((F.coalesce(F.col(f), F.lit(0)) for f in flags), F.lit(0)).cast("int")
    counts = table.groupBy(n.alias("n_labels")).agg(F.count(F.lit(1)).alias("stores"))
    # at most ten rows after the aggregation, so a window over all of them is cheap
    total = F.sum("stores").over(Window.partitionBy())
    return counts.select("n_labels", "stores", (F.col("stores") / total).alias("share"))


def storetype_label_rates(table: DataFrame, flags: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Per store type and flag: stores of that type, positives and their rate."""
    g = table.groupBy("storetype").agg(F.count(F.lit(1)).alias("_stores"),
                                       *[F.count_if(F.col(f) == 1).alias(f) for f in flags])
    return g.select("storetype", F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col("_stores").cast("long").alias("stores"),
                 F.col(f).cast("long").alias("positives"), (F.col(f) / F.col("_stores")).alias("rate"))
        for f in flags
    ])).alias("_u")).select("storetype", "_u.*")


def profile_scores(scores: DataFrame, columns: list[str] = SCORE_COLUMNS) -> DataFrame:
    """Per model and score column: rows, distinct ids, NULLs, NaNs and the spread of the rest.

    The median is exact and distributed (see ``exact_median``); no group is gathered
    into one task.
    """
    per_model = scores.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))
    long = scores.select("model", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_u")).select("model", "_u.column", "_u.value")
    clean = F.when(~F.isnan("value"), F.col("value"))
    stats = long.groupBy("model", "column").agg(
        F.count_if(F.col("value").isNull()).cast("long").alias("nulls"),
        F.count_if(F.isnan("value")).cast("long").alias("nans"),
        F.min(clean).alias("min"), F.max(clean).alias("max"), F.avg(clean).alias("mean"),
        F.stddev_samp(clean).alias("stddev"),
    )
    med = exact_median(long.select("model", "column", clean.alias("value")), ["model", "column"], "value")
    return (stats.join(per_model, "model").join(med, ["model", "column"], "left")
            .select("model", "column", F.col("rows").cast("long"), F.col("distinct_ids").cast("long"), "nulls",
                    "nans", "min", "max", "mean", "stddev", "median"))


def score_correlations(scores: DataFrame, columns: list[str] = SCORE_COLUMNS) -> DataFrame:
    """Pearson correlation of every pair of score columns per model, over rows where both
    scores are present (NULL and NaN skipped); NULL with fewer than two such rows."""
    def v(c):
        return F.when(~F.isnan(c), F.col(c))

    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    g = scores.groupBy("model").agg(*[F.corr(v(a), v(b)).alias(f"{a}__{b}") for a, b in pairs],
                                    *[F.count_if(v(a).isNotNull() & v(b).isNotNull()).alias(f"n_{a}__{b}")
                                      for a, b in pairs])
    return g.select("model", F.explode(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                 F.col(f"n_{a}__{b}").cast("long").alias("rows"),
                 F.when(F.col(f"n_{a}__{b}") >= 2, F.col(f"{a}__{b}")).alias("correlation"))
        for a, b in pairs])).alias("_u")).select("model", "_u.*")
