"""Near-duplicate detection by SimHash fingerprints, compared exactly.

Distinct fingerprints are packed into tiles whose members agree in how many bits are set in each
quarter. Two fingerprints that differ in d bits differ by at most d in those four counts together, so
only tiles whose counts are that close are compared; within such a pair numpy compares everything with
everything. Each pair of tiles returns just enough links to connect what belongs together, never all
pairs of a group, and connected components join the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetag.llm.components import components
from storetag.llm.frames import free_name, saved

#: Fingerprints in a tile, in expectation at most.
TILE = 1024


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the whole text.

    Words are split at ASCII white space after lower-casing A-Z. Each run of ``shingle`` words votes
    with its XXH64 (seed 42), repeats included. Shorter texts vote once; without words the result is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
    first = [0, *ends[: len(last) - 1].tolist()]
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(last), 1 << 15):
        part = slice(at, at + (1 << 15))
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first[part], last[part], strict=True)], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), marks], names=["id", "mark"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {kind}, mark long")


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as (a, b), one at most for each node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def _compare(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.int64),) * 2]
            sides = []
            for side in batch.columns:
                sides.append((side.values.to_numpy(), side.offsets.to_numpy().tolist()))
            (left, at), (right, on) = sides
            for i in range(batch.num_rows):
                a, b = left[at[i] : at[i + 1]], right[on[i] : on[i + 1]]
                x, y = np.nonzero(np.bitwise_count((a[:, None] ^ b).view(np.uint64)) <= distance)
                if len(x):
                    found.append(spanning(a[x], b[y]))
            u, v = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

    return run


def close_marks(marks: DataFrame, distance: int) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints ``mark`` within ``distance`` bits."""
    quarters = [F.bit_count(F.shiftrightunsigned("mark", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    code = sum(q * 17**i for i, q in enumerate(quarters)).cast("int")
    marks = marks.select("mark", code.alias("code"))
    # at most 17 ** 4 codes exist, so this side is small by construction
    splits = F.broadcast(marks.groupBy("code").agg(F.ceil(F.count("*") / TILE).cast("int").alias("splits")))
    tiles = saved(
        marks.join(splits, "code")
        .groupBy("code", F.pmod(F.xxhash64("mark"), F.col("splits")).alias("part"))
        .agg(F.collect_list("mark").alias("marks")),
        "tiles",
    )
    steps = [s for s in product(range(-distance, distance + 1), repeat=4) if sum(map(abs, s)) <= distance and s >= (0,) * 4]
    near = F.explode(F.array(*[F.lit(sum(d * 17**i for i, d in enumerate(s))) for s in steps]))
    other = tiles.select(F.col("code").alias("code2"), F.col("part").alias("part2"))
    pairs = (
        tiles.select("code", "part", near.alias("step"))
        .withColumn("code2", F.col("code") + F.col("step"))
        .join(other, "code2")
        .where("code != code2 or part <= part2")
    )
    return (
        pairs.join(tiles, ["code", "part"])
        .withColumnRenamed("marks", "left")
        .join(tiles.toDF("code2", "part2", "right"), ["code2", "part2"])
        .select("left", "right")
        .mapInArrow(_compare(distance), "u long, v long")
        .where("u != v")
    )


def near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links lead to. NULL and blank texts have fingerprint zero
    and are linked like others; NULL ids are ignored in the minimum unless there are no others. Rows
    that repeat an id are documents of their own.
    """
    rows = saved(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    marks = saved(rows.groupBy("mark").agg(F.min("id").alias("first")), "marks")
    links = components(close_marks(marks, distance))
    members = marks.join(links.withColumnRenamed("node", "mark"), "mark", "left").select(
        "mark", "first", F.coalesce("root", "mark").alias("root")
    )
    groups = members.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = members.join(groups, "root").select("mark", "component_id")
    text = F.lpad(F.lower(F.hex("mark")), 16, "0")
    return rows.join(groups, "mark").select(F.col("id").alias(id_col), text.alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents whose group has a smaller id; its columns are unchanged.

    Documents with a NULL id stay, and so does a different text that shares an id with a dropped one.
    """
    text, dropped, dropped_text = F.xxhash64(text_col), free_name(docs, "_dropped"), free_name(docs, "_text")
    name = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), text.alias("text"))
    found = near_copies(docs.select(name.alias("id"), F.col(text_col).alias("text")), shingle, distance, "id", "text")
    extra = found.where("id.id != component_id.id").select(F.col("id.id").alias(dropped), F.col("id.text").alias(dropped_text)).distinct()
    return docs.join(extra, (F.col(id_col) == F.col(dropped)) & (text == F.col(dropped_text)), "left_anti")
