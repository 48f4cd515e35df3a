"""Exact top-k search by inner product.

The k-th best score of every query is found by histogram selection. All pairs of a query block and a
vector block are scored; each pair reports how many scores fall into each of 2,048 equal
bins, and the summed histogram shows in which bin the k-th best score lies. The next round cuts that bin
into 2,048 again, until bins hold a single score. One more pass keeps the vectors that reach the k-th score,
and ties go to the smallest id.

Blocks have a fixed number of rows and meet through a shuffle, so neither the queries nor the
vectors are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetag.llm.frames import saved

#: Rows in a block, and bits of the score that one round settles.
BLOCK, BITS = 4096, 11
_CELL = 512  # queries scored at a time


def _pack(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ids, rows = {}, {}
        for batch in batches:
            vectors = batch.column(1)
            for id_, vector in zip(batch.column(0).to_pylist(), vectors, strict=True):
                values = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
                ids.setdefault(len(values), []).append(id_)
                rows.setdefault(len(values), []).append(values)
        for width, found in rows.items():
            block = np.array(found)
            norm = float(np.sqrt((block**2).sum(1).max()))
            values = [TaskContext.get().partitionId(), width, ids[width], block.astype("<i8").tobytes(), norm]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], ["block", "width", "ids", "data", "norm"])

    return run


def _blocks(vectors: DataFrame, scale: int, name: str) -> tuple[DataFrame, int]:
    """Vectors packed into numbered blocks, one row for each block and vector length."""
    count = max(1, -(-vectors.count() // BLOCK))
    packed = vectors.repartition(count).mapInArrow(_pack(scale), "block int, width int, ids array<long>, data binary, norm double")
    return saved(packed, name), count


def _scores(query: dict, vector: dict) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of some queries at a time against one block; a query's own row gets none (the lowest integer)."""
    width = query["width"]
    q, v = (np.frombuffer(x["data"], "<i8").reshape(-1, width) if width else np.zeros((len(x["ids"]), 0), np.int64) for x in (query, vector))
    exact = query["norm"] * vector["norm"] < 2.0**52  # then float sums are whole numbers without rounding
    ids, own = np.array(vector["ids"]), np.array(query["ids"])
    right = v.T.astype(np.float64) if exact else v.T
    for at in range(0, len(q), _CELL):
        score = (q[at : at + _CELL].astype(right.dtype) @ right).astype(np.int64)
        score[own[at : at + _CELL, None] == ids] = np.iinfo(np.int64).min
        yield at, score


def _histogram(k: int, shift: int, bits: int):
    """Counts per query and bin, from the best bin down to the one with this block's own k-th best score:
    the overall k-th best cannot lie lower."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.empty((4, 0), np.int64)]
        for query in left.to_pylist():
            floor = np.array(query["floor"])
            for vector in right.to_pylist():
                if vector["width"] != query["width"]:
                    continue
                for at, score in _scores(query, vector):
                    low = floor[at : at + len(score), None]
                    inside = (score >= low) & (score - low < 1 << (shift + bits))
                    row, _ = np.nonzero(inside)
                    cell = (row << bits) + ((score - low)[inside] >> shift)
                    counts = np.bincount(cell, minlength=len(score) << bits).reshape(len(score), -1)[:, ::-1]
                    above = np.cumsum(counts, 1) - counts
                    row, bin_ = np.nonzero((counts > 0) & (above < k))
                    block = np.full(len(row), query["width"])
                    out.append(np.stack([block, row + at, counts.shape[1] - 1 - bin_, counts[row, bin_]]))
        return pa.table(list(np.concatenate(out, 1)), names=["width", "at", "bin", "n"]).append_column(
            "qblock", pa.array([left["qblock"][0].as_py() if len(left) else 0] * sum(x.shape[1] for x in out), pa.int32())
        )

    return run


def _winners(k: int):
    """The vectors that reach their query's k-th best score, at most k of a block."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.empty((3, 0), np.int64)]
        keys = [np.empty((2, 0), np.int64)]
        for query in left.to_pylist():
            floor, own = np.array(query["floor"]), np.array(query["ids"])
            for vector in right.to_pylist():
                if vector["width"] != query["width"]:
                    continue
                ids = np.array(vector["ids"])
                for at, score in _scores(query, vector):
                    row, col = np.nonzero((score >= floor[at : at + len(score), None]) & (score > np.iinfo(np.int64).min))
                    value = score[row, col]
                    order = np.lexsort((ids[col], -value, row))
                    row, col, value = row[order], col[order], value[order]
                    place = np.arange(len(row)) - np.searchsorted(row, row)
                    best = place < k
                    out.append(np.stack([own[at + row[best]], ids[col[best]], value[best]]))
                    keys.append(np.stack([np.full(best.sum(), query["qblock"] << 32 | query["width"]), row[best] + at]))
        return pa.table([*np.concatenate(keys, 1), *np.concatenate(out, 1)], names=["source", "at", "query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best matches of every row for which ``queries`` holds, among all rows with other ids.

    Components become floor(``scale`` * x). Returns ``query_id``, ``rank`` (from 1), the match's ``vec_id`` and
    its ``score``, the inner product of the integer vectors. Ties go to the smaller id; a query with fewer than k
    candidates gets them all. Rows with a NULL id, a NULL vector or a NULL or non-finite component take no part,
    and only vectors of equal length are compared. Rows that repeat a query's id are queries of their own.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = vectors.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")]
    candidates, n_blocks = _blocks(used.select(*columns), scale, "vector-blocks")
    asked, n_asked = _blocks(used.where(queries).select(*columns), scale, "query-blocks")
    asked = asked.withColumnRenamed("block", "qblock")

    # no score exceeds the product of the longest vectors
    longest = [x.agg(F.max("norm")).first()[0] or 0.0 for x in (asked, candidates)]
    span = max(1, int(longest[0] * longest[1]).bit_length() + 1)
    lowest = -(1 << (span - 1)) if span < 64 else -(1 << 62)
    start = F.transform("ids", lambda _: F.struct(F.lit(lowest).cast("long").alias("floor"), F.lit(k).cast("long").alias("need")))
    state = asked.select("qblock", "width", F.posexplode(start).alias("at", "s")).select("qblock", "width", "at", "s.*")

    def meet(work, schema: str) -> DataFrame:
        """Apply ``work`` to every pair of a query block and a vector block."""
        floors = state.groupBy("qblock", "width").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "floor"))), lambda s: s["floor"]).alias("floor"))
        left = asked.join(floors, ["qblock", "width"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        right = candidates.withColumn("qblock", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))))
        return left.groupBy("block", "qblock").cogroup(right.groupBy("block", "qblock")).applyInArrow(work, schema)

    shift = span
    while shift > 0:
        bits = min(BITS, shift)
        shift -= bits
        counts = meet(_histogram(k, shift, bits), "width long, at long, bin long, n long, qblock int")
        counts = counts.groupBy("qblock", "width", "at", "bin").agg(F.sum("n").alias("n"))
        best_first = Window.partitionBy("qblock", "width", "at").orderBy(F.desc("bin"))
        above = F.sum("n").over(best_first) - F.col("n")
        key = ["qblock", "width", "at"]
        # the bin that holds the score still needed; without one, all candidates are wanted
        found = (
            counts.withColumn("above", above)
            .join(state, key)
            .where((F.col("above") < F.col("need")) & (F.col("above") + F.col("n") >= F.col("need")))
            .select(*key, (F.col("floor") + F.col("bin") * (1 << shift)).alias("f"), (F.col("need") - F.col("above")).alias("d"))
        )
        state = saved(
            state.join(found, key, "left").select(*key, F.coalesce("f", "floor").alias("floor"), F.coalesce("d", "need").alias("need")),
            "score-floors",
        )
    won = meet(_winners(k), "source long, at long, query_id long, vec_id long, score long")
    order = Window.partitionBy("source", "at").orderBy(F.desc("score"), "vec_id")
    return won.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
