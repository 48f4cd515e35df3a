"""Scoring texts with a language model that mixes bit predictors.

A text is a sequence of bytes: its words, each ended by a space, and one more space as end mark. Bytes are spelt
in four to twelve bits, common ones in the fewest. The model predicts a text bit by bit from what precedes: six predictors look up how often a one followed in the same context
(the last one to four bytes, across words; the word so far; and the word so far with the whole word before it).
Contexts are hashed into tables. The predictors' logits are added with weights that depend on the bit's place and
on how well the longest context is known. The weights are learned online, and a final table adapts the mixed
probability to what was actually observed.

Exact token counts, for comparison, are added up from blocks of documents. A block numbers its distinct words and sends
each of them once, in buckets; the words' counts over all blocks come back in the same order. The documents stay
behind as sequences of word numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count as counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetag.llm.frames import saved

#: Documents and words in a block at most (one more document may go over the words).
DOCS, WORDS = 8192, 1 << 22
#: Parts that all distinct words are divided into; one at a time is in memory.
BUCKETS = 4096
#: Slots of each predictor's table (a power of two), and slots that travel together when tables are added.
SLOTS, PIECE = 1 << 19, 1 << 14
ORDERS = 6
#: Digits of a byte's code at most, of four bits each; sets of weights (by level and bit); steps of the final table.
DIGITS, LEVELS = 3, 4
GATES, STEPS = LEVELS * DIGITS * 4, 33
#: Steps of a logit between two whole numbers, and of the final table between two of its own.
FINE, FINER = 12, 8
#: Bytes that are predicted at once.
PART = 1 << 13
_SPACE = 32


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and the end mark."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), b""]


def _binaries(sizes: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    """A column of binary values of ``sizes`` bytes that follow each other in ``data``."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _blocks(kind: str, model):
    """Score documents by ``model`` and divide them into blocks. A block has a row for each bucket of its distinct words, with
    how often they occur in texts to learn from, and a last row with its documents as sequences of word numbers."""
    ids = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())

    def close(key: int, words: dict, docs: list, learn: list, found: list, scores: list) -> pa.RecordBatch:
        names, sizes = list(words), np.fromiter(map(len, found), np.int64, len(found))
        bucket = np.fromiter(map(crc32, names), np.int64, len(names)) % BUCKETS
        order = np.argsort(bucket, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        tokens = rank.take(np.concatenate(found))
        learned = np.bincount(tokens[np.repeat(np.array(learn, bool), sizes)], minlength=len(names)).astype("<i8")
        lengths = np.fromiter(map(len, names), np.int64, len(names)).take(order) + 1
        n_bytes = np.add.reduceat(lengths.take(tokens), np.cumsum(sizes) - sizes)
        names = [names[i] for i in order.tolist()]
        buckets, starts, held = np.unique(bucket.take(order), return_index=True, return_counts=True)
        joined = [b" ".join(names[a : a + n]) for a, n in zip(starts.tolist(), held.tolist(), strict=True)]
        values = _binaries(np.append(held * 8, len(tokens) * 4), learned.tobytes() + tokens.astype("<u4").tobytes())
        lists = [pa.array([*[[]] * len(buckets), x], pa.list_(t)) for x, t in (
            (docs, ids), (sizes, pa.int64()), (n_bytes, pa.int64()), (scores, pa.float64()))]
        columns = [pa.array(np.full(len(values), key)), pa.array(np.append(buckets, BUCKETS), pa.int32()), pa.array([*joined, b""], pa.binary())]
        return pa.RecordBatch.from_arrays([*columns, values, *lists], ["block", "bucket", "words", "values", "docs", "n_tokens", "n_bytes", "scores"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        key, words = TaskContext.get().partitionId() << 32, defaultdict(counter().__next__)
        docs, learn, found, scores, held = [], [], [], [], 0
        mixer = Mixer(*model.value)
        for batch in batches:
            values = (x for bits in _some([batch.select(["text"])]) for x in mixer.log2(bits).tolist())
            for doc, text, use, score in zip(*(c for c in batch.columns), values, strict=True):
                parts = _words(text.as_py())
                scores.append(score)
                found.append(np.fromiter(map(words.__getitem__, parts), np.int64, len(parts)))
                docs.append(doc.as_py())
                learn.append(bool(use.as_py()))
                held += len(parts)
                if len(docs) == DOCS or held >= WORDS:
                    yield close(key, words, docs, learn, found, scores)
                    key, words = key + 1, defaultdict(counter().__next__)
                    docs, learn, found, scores, held = [], [], [], [], 0
        if docs:
            yield close(key, words, docs, learn, found, scores)

    return run


def _total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace what a block has learned of its words by what all blocks have. Rows come by bucket; the first one of
    a bucket also has the bucket's occurrences and distinct words."""

    def close(bucket: int, blocks: list, words: list, values: list) -> pa.RecordBatch:
        seen = defaultdict(counter().__next__)
        at = np.fromiter(map(seen.__getitem__, b" ".join(words).split(b" ")), np.int64)
        total = np.bincount(at, np.frombuffer(b"".join(values), "<i8")).astype("<i8")
        first = np.arange(len(blocks)) == 0
        columns = [pa.array(blocks), pa.array(np.full(len(blocks), bucket), pa.int32()), _binaries(np.array([len(v) for v in values]), total.take(at).tobytes())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(first * total.sum()), pa.array(first * (total > 0).sum())], ["block", "bucket", "values", "n", "types"])

    now, held = None, ([], [], [])
    for batch in batches:
        for block, bucket, words, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if bucket != now and held[0]:
                yield close(now, *held)
                held = ([], [], [])
            now = bucket
            for column, value in zip(held, (block, words, values), strict=True):
                column.append(value)
    if held[0]:
        yield close(now, *held)


class _Bits:
    """All bits of some texts: for each predictor the slot its context falls into."""

    def __init__(self, texts: list[bytes]):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.text = text = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        self.starts = np.cumsum(sizes) - sizes
        self.slots = np.empty((ORDERS, len(text)), np.int64)
        # the last four bytes, the nearest one lowest; there are spaces before a text
        last, wide = np.zeros(len(text), np.uint32), text.astype(np.uint32)
        for n in range(4):
            last[n + 1 :] |= wide[: -n - 1] << 8 * n
        for n in range(4):
            at = self.starts[sizes > n] + n
            last[at] = last[at] & (1 << 8 * n) - 1 | (0x20202020 << 8 * n) % 2**32
        for n in range(4):
            self.slots[n] = _slots((last & 2 ** (8 * n + 8) - 1) * np.uint32(0x9E3779B1))
        start = np.zeros(len(text), bool)
        start[self.starts] = True
        begins = np.flatnonzero(start | np.concatenate([[True], text[:-1] == _SPACE]))
        lengths = np.diff(begins, append=len(text))
        power = np.cumprod(np.full(int(lengths.max()), 0xD6E8FEB86659FD93, np.uint64))
        worth = (wide + np.uint64(1)) * power[np.arange(len(text)) - np.repeat(begins, lengths)]
        total = np.cumsum(worth) - worth
        so_far = total - np.repeat(total[begins], lengths)
        before = np.diff(total[begins], prepend=np.uint64(0)) * np.uint64(0xE7037ED1A0B428DB)
        before[start[begins]] = 0  # a text doesn't depend on the one before it
        so_far *= np.uint64(0xA0761D6478BD642F)
        self.slots[4] = _slots(so_far * np.uint64(0x8EBC6AF09C88C6E3))
        self.slots[5] = _slots((so_far ^ np.repeat(before, lengths)) * np.uint64(0x9E3779B97F4A7C15))

    def digits(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For some bytes at a time: a place in their codes, the bytes that have a digit there (by position), and where each
        predictor finds that digit (predictor, byte)."""
        for at in range(0, len(self.text), PART):
            text, slots = self.text[at : at + PART], self.slots[:, at : at + PART]
            byte = np.arange(at, at + len(text))
            for place in range(DIGITS):
                if place:
                    longer = np.flatnonzero(_LENGTHS.take(text) > place)
                    text, slots, byte = text[longer], slots.take(longer, 1), byte[longer]
                if len(text):
                    yield place, byte, slots ^ _STEPS[place].take(text)


def _slots(context: np.ndarray) -> np.ndarray:
    """The first of the sixteen slots that a context's next digit takes, by the context's highest bits."""
    return context >> (8 * context.itemsize - SLOTS.bit_length() + 5) << 4


def _code() -> tuple[np.ndarray, np.ndarray]:
    """How bytes are spelt in digits of four bits: the commonest in one, rare ones in three, so that a text takes fewer
    predictions. Returns every byte's number of digits and, by place, each digit with the change of slots that the digits
    before it bring."""
    common = [*b" etaonisrhldcumfpgwybvkxjqz,.-'0123456789", 0xC3, 0xD0, 0xD1, *range(0xE3, 0xEA), *range(0x80, 0xC0)]
    lengths, steps = np.empty(256, np.uint8), np.zeros((DIGITS, 256), np.int64)
    for rank, byte in enumerate(dict.fromkeys([*common, *range(256)])):
        # ten bytes have one digit, 84 have two; twelve pairs of digits are left to begin the codes of the rest
        pair = 160 + rank - 10 if rank < 94 else 244 + (rank - 94) // 16
        digits = [rank] if rank < 10 else [pair >> 4, pair & 15] if rank < 94 else [pair >> 4, pair & 15, (rank - 94) % 16]
        lengths[byte], before = len(digits), 0
        for place, digit in enumerate(digits):
            steps[place, byte] = int(_slots(np.uint64(before * 0xE7037ED1A0B428DB % 2**64))) | digit
            before = before << 4 | digit
    return lengths, steps


_LENGTHS, _STEPS = _code()
#: For every bit of a digit, and digit: which of the context's slots predicts it, and the bit.
_NODES = np.array([[1 << k | digit >> (4 - k) for digit in range(16)] for k in range(4)])
_BITS = np.array([[digit >> (3 - k) & 1 for digit in range(16)] for k in range(4)])


def _some(batches: Iterable[pa.RecordBatch]) -> Iterator[_Bits]:
    """The texts in the first column, some at a time: few enough for the processor's cache."""
    for batch in batches:
        texts, held = [], 0
        for text in batch.column(0):
            texts.append(b" ".join(_words(text.as_py())))
            held += len(texts[-1])
            if held >= 1 << 15:
                yield _Bits(texts)
                texts, held = [], 0
        if texts:
            yield _Bits(texts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each digit follows each context, in pieces."""
    digits = np.zeros((ORDERS, SLOTS), np.int64)
    for bits in _some(batches):
        for _, _, slots in bits.digits():
            for total, slot in zip(digits, slots, strict=True):
                np.add.at(total, slot, 1)
    if digits.any():
        pieces = digits.reshape(-1, PIECE)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array([p.tobytes() for p in pieces], pa.binary())], ["piece", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up pieces and turn digits into the zeros and ones of their bits."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            total[piece] = total.get(piece, 0) + np.frombuffer(counts.as_py(), "<i8")
    for piece, digits in total.items():
        table = np.zeros((PIECE // 16, 16, 2), np.int64)
        for digit in range(16):
            for node, bit in zip(_NODES[:, digit], _BITS[:, digit], strict=True):
                table[:, node, bit] += digits[digit::16]
        yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([table.tobytes()], pa.binary())], ["piece", "counts"])


class Mixer:
    """The bit predictors' tables, the gated weights and the final adaptive table."""

    def __init__(self, table: np.ndarray, weights: np.ndarray | None = None, seen: np.ndarray | None = None):
        self.table, self.packed = table, None
        self.weights = np.full((GATES, ORDERS), 0.3) if weights is None else weights
        self.seen = np.tile(_squash(np.linspace(-8, 8, STEPS))[:, None] * [-20.0, 20.0] + [20.0, 0.0], (DIGITS * 4, 1, 1)) if seen is None else seen
        known = table[-1].reshape(-1, 16, 2)[:, 1].sum(-1)
        self.level = np.repeat(np.minimum(np.log2(known + 1), LEVELS - 1).astype(np.uint8), 16)

    def logits(self, without: bool = False) -> np.ndarray:
        """For each predictor, slot and digit the logits of the digit's four bits, a byte each in steps of 1 / FINE: small
        tables stay in the processor's cache. ``without`` is for texts that are part of the counts: it leaves the digit out."""
        packed = np.empty((ORDERS, SLOTS), np.uint32)
        for order, counts in enumerate(self.table.reshape(ORDERS, -1, 16, 2)):
            zeros, ones = counts.astype(np.float32).transpose(2, 0, 1)[..., _NODES.T]
            if without:
                zeros, ones = np.maximum(zeros - (1 - _BITS.T), 0), np.maximum(ones - _BITS.T, 0)
            logits = np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2)))
            packed[order] = np.ascontiguousarray(np.clip(np.rint(logits * FINE), -127, 127), np.int8).view(np.uint32).ravel()
        return packed

    def _mixed(self, bits: _Bits, logits: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The weights and final tables in use, some bytes, a digit of each, the logits of its bits (byte, predictor and bit) and
        the mixed ones (byte, bit)."""
        for place, byte, slots in bits.digits():
            found = np.empty((len(byte), ORDERS), np.uint32)
            for order, slot in enumerate(slots):
                found[:, order] = logits[order].take(slot, mode="wrap")
            level, digit = self.level.take(slots[-1]), slots[-1] & 15
            for gate in np.flatnonzero(np.bincount(level)):
                some = np.flatnonzero(level == gate)
                if len(some) == len(level):
                    some = slice(None)
                x = found[some].view(np.int8).astype(np.float32)
                gates = slice((gate * DIGITS + place) * 4, (gate * DIGITS + place + 1) * 4)
                # whole numbers below 2^24 in all: sums are exact, so a text's score doesn't depend on its neighbours
                weights = np.clip(np.rint(self.weights[gates].T * 1024), -16383, 16383).astype(np.float32)
                now = x @ (weights[:, :, None] * np.eye(4, dtype=np.float32)).reshape(-1, 4)
                now *= np.float32(1 / 1024 / FINE)
                yield gates, slice(place * 4, place * 4 + 4), byte[some], digit[some], x, np.clip(now, -7.99, 7.99, out=now)

    def learn(self, bits: _Bits, without: np.ndarray) -> None:
        for gates, places, byte, digit, x, now in self._mixed(bits, without):
            cell = _cells(digit, STEPS)
            wrong = (cell & 1).astype(np.float32).reshape(-1, 4) - _squash(now)
            slope = np.einsum("ojj->jo", (x.T @ wrong).reshape(ORDERS, 4, 4))
            self.weights[gates] += 0.075 / FINE * slope / (len(byte) + 50.0)
            cell = cell + np.rint((now.ravel() + 8) * 2).astype(np.int64) * 2
            self.seen[places] += np.bincount(cell, minlength=4 * STEPS * 2).reshape(4, STEPS, 2)

    def log2(self, bits: _Bits) -> np.ndarray:
        """Binary logarithm of each text's probability."""
        if self.packed is None:
            self.packed = self.logits()
        chance = np.zeros(len(bits.text))
        n = (STEPS - 1) * FINER + 1
        share = np.stack([np.interp(np.arange(n) / FINER, np.arange(STEPS), s) for s in self.seen[..., 1] / self.seen.sum(-1)])
        cost = np.log2(np.stack([1 - share, share], -1)).reshape(DIGITS * 4, -1).astype(np.float32)
        for _, places, byte, digit, _, now in self._mixed(bits, self.packed):
            now += 8
            now *= 2 * FINER
            found = cost[places].ravel().take(np.rint(now, out=now).ravel().astype(np.int64) * 2 + _cells(digit, n))
            chance[byte] += found[::4] + found[1::4] + found[2::4] + found[3::4]
        return np.add.reduceat(chance, bits.starts)


def _cells(digit: np.ndarray, steps: int) -> np.ndarray:
    """For the four bits of each digit, where they count in four tables of ``steps`` zeros and ones."""
    each = np.ascontiguousarray(_BITS.T + np.arange(4) * steps * 2, np.int16)
    return each.view(np.int64).ravel().take(digit).view(np.int16)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _fit(known: DataFrame) -> Mixer:
    """Learn from the ``text`` rows of ``known``. Tables and weights have a fixed size."""
    pieces = known.mapInArrow(_count, "piece int, counts binary").repartition("piece").mapInArrow(_add, "piece int, counts binary").collect()
    table = np.zeros((ORDERS * SLOTS // PIECE, PIECE * 2), np.int64)
    for piece, counts in pieces:
        table[piece] = np.frombuffer(counts, "<i8")
    start = Mixer(np.minimum(table, 2**31 - 1).astype(np.int32).reshape(ORDERS, SLOTS, 2))
    shared = known.sparkSession.sparkContext.broadcast(start.table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, size = Mixer(shared.value), 0
        before, without = mixer.seen.copy(), mixer.logits(without=True)
        for bits in _some(batches):
            mixer.learn(bits, without)
            size += len(bits.text)
        if size:
            values = np.concatenate([(mixer.weights * size).ravel(), (mixer.seen - before).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([values.tolist()])], ["size", "sums"])

    # one value per weight: added up by position, whatever the number of tasks
    learned = known.mapInArrow(run, "size long, sums array<double>")
    sums = learned.select("size", F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x"), F.sum("size")).orderBy("at").collect()
    if sums:
        values = np.array([s[1] for s in sums])
        start.weights = values[: GATES * ORDERS].reshape(GATES, ORDERS) / sums[0][2]
        start.seen = start.seen + values[GATES * ORDERS :].reshape(start.seen.shape)
    return start


def _sum_documents(kind: str, n: int, types: int, names: list[str]):
    """Add up what the words of each document are worth. Rows come by block: its words' counts by bucket, then its documents."""
    ids = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = []
        for batch in batches:
            for i, (bucket, values) in enumerate(zip(batch.column("bucket").to_pylist(), batch.column("values"), strict=True)):
                if bucket < BUCKETS:
                    counts.append(values.as_py())
                    continue
                count, tokens = np.frombuffer(b"".join(counts), "<i8"), np.frombuffer(values.as_py(), "<u4").astype(np.int64)
                docs, sizes, n_bytes, scores = (batch.column(c)[i].values for c in ("docs", "n_tokens", "n_bytes", "scores"))
                starts = np.cumsum(sizes) - sizes.to_numpy()
                known = np.add.reduceat((count > 0).astype(np.int64).take(tokens), starts)
                base = np.add.reduceat(np.log10((count + 0.5) / (n + 0.5 * (types + 1))).take(tokens), starts)
                yield pa.RecordBatch.from_arrays([docs.cast(ids), sizes, pa.array(known), n_bytes, pa.array(base), scores], names)
                counts = []

    return run


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model learned from the rows for which ``learn`` holds.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end mark per text. Returns one
    row per document: id, ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score`` (log10
    probability under smoothed token counts), ``score`` (under this model) and ``bits_per_byte`` of the words, their
    spaces and the end mark. NULL and empty texts hold the end mark alone. Repeated rows count and are scored
    each on their own. Without anything to learn from, all counts are zero and the model guesses.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    lists = {"docs": kind, "n_tokens": "long", "n_bytes": "long", "scores": "double"}
    schema = "block long, bucket int, words binary, values binary, " + ", ".join(f"{c} array<{t}>" for c, t in lists.items())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), learn.alias("learn"))
    mixer = _fit(rows.where("learn").select("text"))
    shared = spark.sparkContext.broadcast((mixer.table, mixer.weights, mixer.seen))
    blocks = saved(rows.mapInArrow(_blocks(kind, shared), schema), "word-blocks")
    words = blocks.where(F.col("bucket") < BUCKETS).select("block", "bucket", "words", "values").repartition("bucket").sortWithinPartitions("bucket")
    counts = saved(words.mapInArrow(_total, "block long, bucket int, values binary, n long, types long"), "word-counts")
    n, types = (x or 0 for x in counts.agg(F.sum("n"), F.sum("types")).first())
    # empty lists, since runs of NULL lists are slow to hand over to Python
    counts = counts.select("block", "bucket", "values", *[F.array().cast(f"array<{t}>").alias(c) for c, t in lists.items()])
    found = counts.union(blocks.where(F.col("bucket") == BUCKETS).drop("words")).repartition("block").sortWithinPartitions("block", "bucket")
    names = [id_col, "n_tokens", "n_known", "n_bytes", "base_score", "score"]
    out = found.mapInArrow(_sum_documents(kind, n, types, names), f"`{id_col}` {kind}, n_tokens long, n_known long, n_bytes long, base_score double, score double")
    return out.select(
        id_col, "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") * float(np.log10(2))).alias("score"), (-F.col("score") / F.col("n_bytes")).alias("bits_per_byte"),
    )
