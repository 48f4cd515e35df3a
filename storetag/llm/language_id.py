"""Language identification from averaged subword embeddings.

Every run of two to four letters of a word, word ends included, is hashed to an embedding. A text is
the mean of its embeddings, and a linear softmax layer turns that mean into one probability per
language. Both layers are trained together by stochastic gradient descent on a bounded sample of
labelled documents; a tenth of the sample is kept back, in whole texts, to calibrate the probabilities and
to find the confidence below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS, WIDTH, GRAMS = 1 << 15, 16, (2, 3, 4)
#: Labelled documents in the training sample, in expectation, over all languages together.
SAMPLE_DOCS = 4000
#: Share of texts in a learned language that calibration lets go unrecognised.
REJECTED = 0.001
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool)


def subwords(text: str, letters: np.ndarray) -> np.ndarray:
    """Buckets of all letter runs in the whole text; empty when it has no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = letters[points]
    if not is_letter.any():
        return np.empty(0, np.int64)
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    word = np.where(is_letter, points, 0)[keep]  # words, each ended by one zero
    word = np.concatenate([[0], word, [0]]).astype(np.uint32)
    found = []
    for n in GRAMS:
        if len(word) < n:
            continue
        runs = np.full(len(word) - n + 1, n, np.uint32)
        inside = np.ones(len(runs), bool)
        for i in range(n):
            part = word[i : len(word) - n + 1 + i]
            runs = (runs ^ part) * np.uint32(0x01000193)
            if 0 < i < n - 1:
                inside &= part != 0
        found.append(runs[inside])
    runs = np.concatenate(found)
    runs ^= runs >> np.uint32(15)
    runs *= np.uint32(0x2C1B3C6D)
    return (runs >> np.uint32(17)).astype(np.int64)


@dataclass
class LanguageModel:
    """``table`` holds each bucket's embedding already multiplied by the linear layer, scaled by
    the calibrated temperature."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    least: float

    def predict(self, text: str | None, letters: np.ndarray) -> tuple[str, float]:
        runs = subwords(text or "", letters)
        if not len(runs) or not self.languages:
            return UNKNOWN, 0.0
        p = softmax(self.table[runs].mean(0, dtype=np.float64) + self.bias)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subwords of sampled texts: their buckets, and how often each occurs.

    One text in ten is kept back whole, for calibration. Of the others, three pieces are used, from anywhere in the text and
    of 30 to 1,000 characters, so that the model learns to judge short texts as well as long ones.
    """
    letters = letter_table()
    for batch in batches:
        rows = []
        for lang, text, seed in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            draw = np.random.default_rng(seed & 0xFFFFFFFF)
            check, pieces = bool(draw.random() < 0.1), [text]
            if not check:
                sizes = [int(30 * 33.0 ** draw.random()) for _ in range(3)]
                starts = [int(draw.integers(0, max(1, len(text) - n + 1))) for n in sizes]
                pieces = [text[a : a + n] for a, n in zip(starts, sizes, strict=True)]
            for piece in pieces:
                buckets, often = np.unique(subwords(piece, letters), return_counts=True)
                if len(buckets):
                    rows.append({"lang": lang, "check": check, "seed": seed, "buckets": buckets.astype("int32"), "often": often.astype("int32")})
        kinds = pa.schema([("lang", pa.string()), ("check", pa.bool_()), ("seed", pa.int64()), ("buckets", pa.list_(pa.int32())), ("often", pa.list_(pa.int32()))])
        yield pa.RecordBatch.from_pylist(rows, kinds)


def fit(docs: DataFrame, learn: Column, text_col: str = "text", lang_col: str = "lang",
        id_col: str = "doc_id", sample_docs: int = SAMPLE_DOCS, epochs: int = 4) -> LanguageModel:
    """Train on the rows for which ``learn`` holds and text and language are not NULL.

    About ``sample_docs`` of them are used, the same number for each language where possible.
    Without any such row the model knows no language and calls every text unknown.
    """
    rows = docs.where(learn & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 0.0)
    draw = F.xxhash64(F.col(id_col).cast("string"), F.lit("sample"))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample_docs / len(languages) / n))])
    sample = (
        rows.where(F.pmod(draw, F.lit(1_000_000)) < 1_000_000 * F.element_at(share, F.col(lang_col)))
        .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), draw.alias("draw"))
        .mapInArrow(_samples, "lang string, check boolean, seed long, buckets array<int>, often array<int>")
        .toPandas()
        .sort_values(["lang", "seed"], kind="stable")
    )
    if sample.empty:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 0.0)
    # without Arrow, arrays arrive as lists
    found = [(np.asarray(b), np.asarray(n) / np.sum(n)) for b, n in zip(sample["buckets"], sample["often"], strict=True)]
    target = np.searchsorted(languages, sample["lang"].to_numpy(object).astype(str))
    back = sample["check"].to_numpy(bool)
    train = np.random.default_rng(7).permutation(np.flatnonzero(~back) if not back.all() else np.flatnonzero(back))
    check = np.flatnonzero(back) if back.any() else train
    table, bias = _descend([found[i] for i in train], target[train], len(languages), epochs)
    raw = np.array([found[i][1] @ table[found[i][0]].astype(float) + bias for i in check])
    # as if one more text had been drawn whose language the model could only guess
    doubt = 1 / (len(check) + 1)

    def loss(heat: float) -> float:
        logs = np.log(softmax(raw * heat) + 1e-300)
        return -((1 - doubt) * logs[np.arange(len(check)), target[check]].mean() + doubt * logs.mean())

    heat = min((0.1 * 1.25**k for k in range(25)), key=loss)
    confidence = softmax(raw * heat).max(1)
    # a language likelier than all others together is always recognised
    least = min(0.5, float(np.quantile(confidence, REJECTED)))
    return LanguageModel(languages, (table * heat).astype(np.float32), bias * heat, least)


def _descend(found: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, classes: int, epochs: int, size: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Stochastic gradient descent on both layers; returns their product and the bias."""
    draw = np.random.default_rng(11)
    embedding = draw.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = draw.normal(0, 0.3, (WIDTH, classes)).astype(np.float32), np.zeros(classes, np.float32)
    steps = epochs * -(-len(found) // size)
    for step in range(steps):
        if step % (steps // epochs) == 0:
            order = draw.permutation(len(found))
        at = step % (steps // epochs) * size
        batch = order[at : at + size]
        share = np.zeros((len(batch), BUCKETS), np.float32)
        for row, i in enumerate(batch):
            share[row, found[i][0]] = found[i][1]
        seen = np.flatnonzero(share.any(0))
        share = share[:, seen]
        hidden = share @ embedding[seen]
        wrong = softmax(hidden @ layer + bias)
        wrong[np.arange(len(batch)), target[batch]] -= 1
        rate = 1 - step / steps
        back = wrong @ layer.T
        layer -= rate * 0.5 * hidden.T @ wrong / len(batch)
        bias -= rate * 0.1 * wrong.mean(0)
        embedding[seen] -= rate * 20 * share.T @ back / len(batch) * 5
    return embedding @ layer, bias


def identify(docs: DataFrame, model: LanguageModel, carry: list[str], text_col: str = "text") -> DataFrame:
    """The ``carry`` columns with ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    Texts that are NULL or have no letter get ``und`` with score 0. They are rejected, and so are texts
    whose score is below the calibrated limit; repeated rows each get their own result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(batch.num_columns - 1):
                lang, score = model.predict(text.as_py(), letters)
                langs.append(lang)
                scores.append(score)
            rejected = [lang == UNKNOWN or score < model.least for lang, score in zip(langs, scores, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                names=[*carry, "lang_pred", "score", "rejected"],
            )

    rows = docs.select(*carry, F.col(text_col).alias("_text"))
    kept = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in carry)
    return rows.mapInArrow(run, f"{kept}, lang_pred string, score double, rejected boolean")


def keep_known(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that ``identify`` rejects; its columns are unchanged.

    A model that knows no language, for want of labelled texts, rejects nothing.
    """
    if not model.languages:
        return docs
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            found = [model.predict(t.as_py(), letters) for t in batch.column(place)]
            yield batch.filter(pa.array([lang != UNKNOWN and score >= model.least for lang, score in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
