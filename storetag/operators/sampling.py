"""Reproducible splits, folds and few-shot samples.

Every draw is the seeded hash ``u(seed, key)`` of the row's own key, never a random
generator, so a split is the same on any cluster, partitioning or rerun. Exact sizes
need global ranks; those come from ``global_rank``, which never pulls all rows into
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storetag.functions.exprs import is_binary_flag, seeded_hash_int
from storetag.functions.ranking import global_rank
from storetag.session import checkpointed
from storetag.vocab import FLAG_COLUMNS


def split_train_valid_test(labeled: DataFrame, seed: int = 2023, holdout: float = 0.2,
                           flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Exact train / valid / test split of the distinct rows.

    Rows are ordered by u(seed, id), then name, storetype and the flags (nulls first),
    then id. holdout = round(0.2 n) and valid = round(0.5 holdout), both half to even;
    the first n - holdout rows are train, the next valid rows valid, the rest test.
    """
    rows = labeled.distinct()
    order = [seeded_hash_int(seed, "id").asc(), F.col("name").asc_nulls_first(),
             F.col("storetype").asc_nulls_first(), *[F.col(f).asc_nulls_first() for f in flags],
             F.col("id").asc()]
    r = global_rank(rows, order, rank_col="_r", size_col="_n")
    n_hold = F.bround(F.col("_n") * F.lit(holdout), 0)
    n_valid = F.bround(n_hold * F.lit(0.5), 0)
    split = (F.when(F.col("_r") < F.col("_n") - n_hold, "train")
             .when(F.col("_r") < F.col("_n") - n_hold + n_valid, "valid").otherwise("test"))
    return r.select(*labeled.columns, split.alias("split"))


def split_holdout(labeled: DataFrame, seed: int = 23, holdout: float = 0.2) -> DataFrame:
    """Distinct ids ordered by u(seed, id), then id; the last ceil(0.2 n) are the holdout."""
    ids = labeled.select("id").distinct()
    r = global_rank(ids, [seeded_hash_int(seed, "id").asc(), F.col("id").asc()], rank_col="_r", size_col="_n")
    n_hold = F.ceil(F.col("_n") * F.lit(holdout))
    return r.select("id", F.when(F.col("_r") >= F.col("_n") - n_hold, "holdout").otherwise("train").alias("split"))


def kfold_assign(labeled: DataFrame, k: int = 5) -> DataFrame:
    """Distinct ids sorted by id, cut into k contiguous folds numbered 1..k.

    Fold sizes differ by at most one; the first n mod k folds hold the extra id.
    """
    ids = labeled.select("id").distinct()
    r = global_rank(ids, [F.col("id").asc()], rank_col="_r", size_col="_n")
    q = F.floor(F.col("_n") / k)
    rem = F.col("_n") - q * k
    big = rem * (q + 1)
    fold = F.when(F.col("_r") < big, F.floor(F.col("_r") / (q + 1)) + 1).otherwise(
        rem + F.floor((F.col("_r") - big) / q) + 1)
    return r.select("id", fold.cast("int").alias("fold"))


def support_pool(labeled: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Distinct rows whose id occurs in one distinct row and whose flags are all 0 or 1."""
    d = labeled.distinct()
    single = d.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter("_n = 1").select("id")
    ok = F.lit(True)
    for f in flags:
        ok = ok & is_binary_flag(f)
    return d.join(single, "id", "left_semi").filter(ok)


def support_sample(labeled: DataFrame, k: int = 10, seed: int = 2023,
                   flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Few-shot support set giving every label at least k positives, or all it has.

    Labels are visited in order. For label i, the rows still in the pool with flag i
    set are taken in (u(seed, id), id) order until the label has k positives; each
    drawn row adds all its flags to the counts and leaves the pool. Each round is a
    distributed top-``need`` query (need <= k); only the drawn rows, at most
    labels x k of them, come back to the driver.
    """
    spark = labeled.sparkSession
    pool = support_pool(labeled, flags).select("id", *flags).withColumn("_u", seeded_hash_int(seed, "id"))
    pool = checkpointed(pool)
    counts = [0] * len(flags)
    drawn: list = []
    drawn_ids = spark.createDataFrame([], "id string")
    for i, f in enumerate(flags):
        need = k - counts[i]
        if need <= 0:
            continue
        rest = pool.join(drawn_ids, "id", "left_anti")
        picked = rest.filter(F.col(f) == 1).orderBy("_u", "id").limit(need).collect()
        for row in picked:
            drawn.append(row)
            for j, g in enumerate(flags):
                counts[j] += row[g]
        if picked:
            drawn_ids = spark.createDataFrame([(r["id"],) for r in drawn], "id string")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("draw_order", T.IntegerType())]
                          + [T.StructField(f, T.IntegerType()) for f in flags])
    return spark.createDataFrame([(r["id"], n + 1, *[r[f] for f in flags]) for n, r in enumerate(drawn)], schema)


def query_set(labeled: DataFrame, support: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Pool rows that were not drawn into the support set."""
    return support_pool(labeled, flags).join(support.select("id"), "id", "left_anti")


def support_prune(support: DataFrame, k: int = 10, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Remove surplus support rows while every label keeps at least k positives.

    Rows are visited in draw order; a row is removed only if every label it carries
    still has k or more positives afterwards. The support set holds at most labels x k
    rows by construction, so the pass runs as one Arrow-batched group.
    """
    import pandas as pd

    def prune(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("draw_order")
        counts = pdf[list(flags)].sum().to_dict()
        keep = []
        for _, row in pdf.iterrows():
            carried = [f for f in flags if row[f] == 1]
            if all(counts[f] - 1 >= k for f in carried):
                for f in carried:
                    counts[f] -= 1
                keep.append(False)
            else:
                keep.append(True)
        return pdf[keep].drop(columns=["_g"])

    schema = support.schema
    return support.withColumn("_g", F.lit(0)).groupBy("_g").applyInPandas(prune, schema)
