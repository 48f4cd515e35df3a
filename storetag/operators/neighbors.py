"""Nearest words by cosine similarity, used as synonyms for text augmentation.

Neither search materialises word pairs or gathers vectors on the driver. Words are dealt into blocks of
bounded size; a task compares one block of words with one block of candidates by a matrix product and keeps
only the best k per word, and the winners are then merged. The exact search compares every block with every
other, the approximate one only blocks of the same or a near cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storetag.session import checkpointed

NEIGHBOR_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("rank", T.IntegerType()),
    T.StructField("similar", T.StringType()), T.StructField("cosine", T.DoubleType()),
])

QUERY_BLOCK = 256


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Words whose vector is non-NULL with at least one non-zero value, as doubles."""
    v = vectors.select("word", F.col("vector").cast("array<double>").alias("vector"))
    return v.filter(F.col("vector").isNotNull() & F.exists("vector", lambda x: x != 0)).withColumn(
        "dim", F.size("vector"))


def top_k_against(queries: pd.DataFrame, words: np.ndarray, unit: np.ndarray, k: int) -> pd.DataFrame:
    """Best k candidates per query by cosine (ties: candidate word ascending), excluding the query word.

    ``words`` is sorted ascending and ``unit`` holds the matching unit vectors.
    """
    out_w, out_r, out_s, out_c = [], [], [], []
    if len(queries) == 0 or len(words) == 0:
        return pd.DataFrame({"word": [], "rank": [], "similar": [], "cosine": []})
    q = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    q = q / np.linalg.norm(q, axis=1, keepdims=True)
    qwords = queries["word"].to_numpy()
    for start in range(0, len(q), QUERY_BLOCK):
        sims = q[start:start + QUERY_BLOCK] @ unit.T
        block_words = qwords[start:start + QUERY_BLOCK]
        self_idx = np.searchsorted(words, block_words)
        for i, w in enumerate(block_words):
            row = sims[i]
            j = self_idx[i]
            if j < len(words) and words[j] == w:
                row[j] = -np.inf
            n_ok = int(np.isfinite(row).sum())
            take = min(k, n_ok)
            if take == 0:
                continue
            kth = np.partition(row, -take)[-take]
            cand = np.nonzero(row >= kth)[0]
            order = cand[np.lexsort((cand, -row[cand]))][:take]
            for r, c in enumerate(order):
                out_w.append(w)
                out_r.append(r + 1)
                out_s.append(words[c])
                out_c.append(float(row[c]))
    return pd.DataFrame({"word": out_w, "rank": np.array(out_r, dtype=np.int32), "similar": out_s,
                         "cosine": out_c})


def _search(queries: DataFrame, candidates: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Compare ``queries`` with the ``candidates`` that share their ``keys`` (both: word, vector of length one) and
    return the best k of each word."""
    def best(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if len(q) == 0 or len(c) == 0:
            return pd.DataFrame({"word": [], "rank": [], "similar": [], "cosine": []})
        c = c.sort_values("c_word")
        return top_k_against(q[["word", "vector"]], c["c_word"].to_numpy(), np.stack(c["c_vector"].to_numpy()), k)

    # both sides may come from one DataFrame, so the columns of one are renamed
    candidates = candidates.select(*[F.col(c).alias(f"c_{c}") for c in (*keys, "word", "vector")])
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*[f"c_{c}" for c in keys])).applyInPandas(best, NEIGHBOR_SCHEMA)
    w = Window.partitionBy("word").orderBy(F.col("cosine").desc(), F.col("similar").asc())
    return found.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    return checkpointed(usable_vectors(vectors).withColumn("vector", F.transform("vector", lambda x: x / norm)))


def _dealt(rows: DataFrame, into: str, copied: str) -> DataFrame:
    """Deal words by hash into ``into``, one of as many groups as the column of that name says, and copy them to each
    group of ``copied``."""
    return rows.withColumn(into, F.pmod(F.xxhash64("word"), F.col(f"{into}_groups")).cast("int")).withColumn(
        copied, F.explode(F.sequence(F.lit(0), F.col(f"{copied}_groups") - 1)))


def similar_words(vectors: DataFrame, k: int = 3, block_rows: int = 4_000) -> DataFrame:
    """Top-k other words by cosine for every word with a usable vector (same length only)."""
    unit = _unit_vectors(vectors)
    n = F.lit(max(1, -(-unit.count() // block_rows)))
    rows = unit.withColumns({"left_groups": n, "right_groups": n})
    return _search(_dealt(rows, "left", "right"), _dealt(rows, "right", "left"), ["dim", "left", "right"], k)


def synonyms_table(neighbors: DataFrame) -> DataFrame:
    """word -> array of its similar words, nearest first."""
    g = neighbors.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("rank", "similar"))).alias("_s"))
    return g.select("word", F.transform("_s", lambda x: x["similar"]).alias("synonyms"))


def similar_words_approx(vectors: DataFrame, k: int = 3, probes: int = 8, block_rows: int = 4_000, seed: int = 2023) -> DataFrame:
    """Approximate top-k neighbours by an inverted file over k-means cells of the unit vectors.

    The n vectors of one length are clustered into about the square root of n cells. Each word is compared only
    with the members of its ``probes`` nearest cells. Members of a cell and words probing it are
    dealt into groups of about ``block_rows``, so a task's work is bounded however unbalanced the cells are.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = vectors.sparkSession
    unit = _unit_vectors(vectors)
    found = spark.createDataFrame([], NEIGHBOR_SCHEMA)
    for dim, n in unit.groupBy("dim").count().collect():
        points = unit.filter(F.col("dim") == dim)
        kmeans = KMeans(k=max(1, round(n**0.5)), seed=seed, maxIter=5, featuresCol="_v")
        centres = np.array(kmeans.fit(points.select(array_to_vector("vector").alias("_v"))).clusterCenters())
        shared = spark.sparkContext.broadcast((centres, (centres**2).sum(1) / 2))

        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def nearest_cells(column: pd.Series) -> pd.Series:
            centres, half_norms = shared.value
            cells = []
            for at in range(0, len(column), QUERY_BLOCK):
                near = np.stack(column[at:at + QUERY_BLOCK].to_numpy()) @ centres.T - half_norms
                cells.extend(np.argsort(-near, axis=1, kind="stable")[:, :probes].astype(np.int32))
            return pd.Series(cells, dtype=object)

        probed = checkpointed(points.withColumn("cells", nearest_cells("vector")))
        members = probed.select(F.col("cells")[0].alias("cell"), "word", "vector")
        asking = probed.select(F.explode("cells").alias("cell"), "word", "vector")

        def groups(rows: DataFrame, name: str) -> DataFrame:
            return rows.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

        sizes = groups(asking, "left_groups").join(groups(members, "right_groups"), "cell")
        found = found.unionByName(_search(_dealt(asking.join(sizes, "cell"), "left", "right"),
                                          _dealt(members.join(sizes, "cell"), "right", "left"), ["cell", "left", "right"], k))
    return found
