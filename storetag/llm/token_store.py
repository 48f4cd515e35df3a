"""Tokenised corpora as compressed files of token ids.

A store is a folder with two Parquet tables. ``blocks`` holds runs of whole documents in
ascending id order: their ids and token counts, the position of the block's first token in
the corpus, the Huffman-coded tokens, and bit offsets from which decoding can start. ``codebook`` holds
the code length of every token. Blocks do not depend on each other, so any of them can be read alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetag.llm.huffman import Codebook, decode, encode
from storetag.llm.word_bpe import WordBPE, resident
from storetag.session import fresh_path

#: Tokens after which a block is closed; documents are added up to 2,000 at a time.
BLOCK = 1 << 19


def _as_blocks(shared: Broadcast, end_id: int):
    """Encode the documents of one sorted partition into blocks of raw ids."""

    def block(offset: int, docs: list[pa.Array], sizes: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        from pyspark import TaskContext

        ids = np.concatenate(ids)
        raw = ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4").tobytes()
        docs, sizes = (pa.ListArray.from_arrays([0, len(x)], x) for x in (pa.concat_arrays(docs), pa.array(np.concatenate(sizes), pa.int32())))
        columns = [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([offset]), docs, sizes, pa.array([raw], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["part", "start", "docs", "sizes", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = resident(shared, lambda: WordBPE(shared.value["spec"]))
        offset, held, docs, sizes, parts = 0, 0, [], [], []
        for batch in batches:
            at = 0
            for ids, ends in tokenizer.encode(batch.column(1)):
                docs.append(batch.column(0).slice(at, len(ends)))
                sizes.append(np.diff(ends, prepend=0) + 1)
                parts.append(np.insert(ids, ends, end_id))
                at += len(ends)
                held += len(parts[-1])
                if held >= BLOCK:
                    yield block(offset, docs, sizes, parts)
                    offset, held, docs, sizes, parts = offset + held, 0, [], [], []
        if docs:
            yield block(offset, docs, sizes, parts)

    return run


def _raw(data: bytes, sizes: list[int]) -> np.ndarray:
    return np.frombuffer(data, "<u2" if len(data) == 2 * sum(sizes) else "<u4")


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, np.int64)
    for batch in batches:
        for data, sizes in zip(batch.column(0), batch.column(1), strict=True):
            counts = np.bincount(_raw(data.as_py(), sizes.as_py()), minlength=len(total))
            counts[: len(total)] += total
            total = counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["token", "n"])


def write_store(docs: DataFrame, path: str, spec: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise whole texts with the tokenizer of JSON text ``spec``, end each document with ``end_id``
    and write a store at ``path``.

    NULL and empty texts hold the end id alone. NULL ids come first; rows that repeat an id stay next
    to each other. An empty table gives a store without blocks.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    shared = spark.sparkContext.broadcast({"spec": spec})
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    encoded = fresh_path(spark, "token-ids")
    (
        rows.repartitionByRange(n, "id")
        .sortWithinPartitions("id")
        .mapInArrow(_as_blocks(shared, end_id), f"part int, start long, docs array<{kind}>, sizes array<int>, ids binary")
        .write.option("compression", "zstd")
        .parquet(encoded)
    )
    blocks = spark.read.parquet(encoded)
    # one row per token of the vocabulary
    counts = blocks.select("ids", "sizes").mapInArrow(_tally, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    book = Codebook.fit(counts["token"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))
    lengths = [(int(t), int(b)) for t, b in zip(book.ids, book.lengths, strict=True)]
    spark.createDataFrame(lengths, "token long, bits int").coalesce(1).write.parquet(f"{path}/codebook")
    # one row per range of ids
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.select("part", size.alias("n")).groupBy("part").agg(F.sum("n")).orderBy("part").collect()
    before = np.concatenate([[0], np.cumsum([p[1] for p in parts])]).tolist()
    shift = spark.createDataFrame([(p[0], int(b)) for p, b in zip(parts, before, strict=False)], "part int, before long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = book.encoder()
        for batch in batches:
            coded = [encode(_raw(d.as_py(), s.as_py()), encoder) for d, s in zip(batch.column(3), batch.column(2), strict=True)]
            data, marks = (pa.array(x, pa.binary()) for x in zip(*[(c, m.tobytes()) for c, m in coded], strict=True))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], data, marks], ["start", "docs", "sizes", "data", "checkpoints"])

    placed = blocks.join(F.broadcast(shift), "part").select((F.col("start") + F.col("before")).alias("start"), "docs", "sizes", "ids")
    placed.mapInArrow(run, f"start long, docs array<{kind}>, sizes array<int>, data binary, checkpoints binary").write.option(
        "compression", "none"
    ).parquet(f"{path}/blocks")


def _codebook(spark: SparkSession, path: str) -> Codebook:
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    return Codebook(book["token"].to_numpy(np.int64), book["bits"].to_numpy(np.int64))


def read_store(spark: SparkSession, path: str, with_ids: bool = True, id_col: str = "doc_id") -> DataFrame:
    """One row per document of a store: id, ``start`` (tokens of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers) and, if asked for, its ``ids``."""
    book, blocks = _codebook(spark, path), spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["docs"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = book.decoder()
        for batch in batches:
            for i in range(batch.num_rows):
                first, docs, sizes, data, marks = (c[i] for c in batch.columns)
                sizes = sizes.values.to_numpy().astype(np.int64)
                ids = decode(data.as_py(), np.frombuffer(marks.as_py(), "<u8"), int(sizes.sum()), decoder).astype("<u4")
                ends = np.cumsum(sizes)
                view = memoryview(ids.tobytes())
                crc = [zlib.crc32(view[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                out = [docs.values, pa.array(first.as_py() + ends - sizes), pa.array(sizes), pa.array(crc, pa.int64())]
                names = [id_col, "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int32)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(out, names)

    schema = f"`{id_col}` {kind}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return blocks.select("start", "docs", "sizes", "data", "checkpoints").mapInArrow(run, schema)
