"""Passages that repeat the same words over and over, found on grammar-compressed text.

The word ids of a batch of texts are compressed by Re-Pair: pairs of neighbouring symbols that occur more than once
become new symbols, round by round. What is left of each text is joined pair by pair into one symbol. A run (a stretch in
which words some distance apart are identical) lies across the boundary within exactly one smallest symbol, so
it is enough to look at each symbol's boundary once and to carry what is found there to all places where the symbol occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words compressed together, unless one text is longer.
BATCH_WORDS = 500_000
#: Distances tried at the same time.
TRIED = 1_000_000
_NONE = np.empty((0, 3), np.int64)


class _Words:
    """Word ids in a row, with hashes that compare stretches of them."""

    def __init__(self, ids: np.ndarray, gram: int):
        n = len(ids)
        draw = np.random.default_rng(11)
        value = draw.integers(1, 2**63, int(ids.max(initial=0)) + 1, dtype=np.uint64)[ids]
        powers = np.full(n + 1, int(draw.integers(2**62, 2**63)) | 5, np.uint64)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * self.powers[:n])])
        self.gram = gram

    def agree(self, at: np.ndarray, gap: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Whether ``size`` words from ``at`` equal those ``gap`` places further on."""
        one = self.sums[at + size] - self.sums[at]
        return one * self.powers[gap] == self.sums[at + gap + size] - self.sums[at + gap]

    def reach(self, at: np.ndarray, gap: np.ndarray, most: np.ndarray, ahead: bool) -> np.ndarray:
        """How many words from ``at`` on (or before it) agree with those ``gap`` further on, up to ``most``."""
        good, bad = np.zeros_like(most), most + 1
        while (bad - good > 1).any():
            size = np.where(bad - good > 1, (good + bad) // 2, good)
            same = self.agree(at if ahead else at - size, gap, size)
            good, bad = np.where(same, size, good), np.where(same, bad, size)
        return good

    def crossing(self, first: np.ndarray, middle: np.ndarray, end: np.ndarray, shortest: int, times: int) -> tuple[np.ndarray, np.ndarray]:
        """Runs across ``middle`` within [first, end): numbers of the symbols, and (start, end, period) of each run.

        Any such run holds ``gram`` words that begin or end at the boundary and occur again one period on or before.
        """
        gram, whose, runs = self.gram, [np.empty(0, np.int64)], [_NONE]
        tries = np.where(end - first >= shortest, (end - first) // times, 0)
        total = np.cumsum(tries)
        for low in range(0, int(total[-1]) if len(total) else 0, TRIED):
            k = np.arange(low, min(low + TRIED, int(total[-1])))
            who = np.searchsorted(total, k, "right")
            gap = k - (total[who] - tries[who]) + 1
            for at in (middle[who], middle[who] - gram - gap):
                fits = np.flatnonzero((at >= first[who]) & (at + gap + gram <= end[who]))
                fits = fits[self.agree(at[fits], gap[fits], gram)]
                a, g, w = at[fits], gap[fits], who[fits]
                start = a - self.reach(a, g, a - first[w], ahead=False)
                stop = a + g + self.reach(a, g, end[w] - a - g, ahead=True)
                long = stop - start >= np.maximum(shortest, times * g)
                whose.append(w[long])
                runs.append(np.stack([start, stop, g], axis=1)[long])
        return np.concatenate(whose), np.concatenate(runs)


def _picked(pair: np.ndarray, often: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Pairs to replace now: none overlap, and commoner ones go first. ``pair`` numbers the pair that begins at each place."""
    rank = np.frexp(often.astype(float))[1].astype(np.int64) << 32 | (pair * 2654435761 & 0xFFFFFFFF)
    rank = np.where(linked, rank, -1)
    begins = np.flatnonzero(np.diff(rank, prepend=-2))  # the same pair over and over, as in a row of equal symbols
    sizes = np.diff(begins, append=len(rank))
    high = np.concatenate([[-1], rank[begins], [-1]])
    best = (high[1:-1] > high[:-2]) & (high[1:-1] > high[2:])
    offset = np.arange(len(rank)) - np.repeat(begins, sizes)
    return np.flatnonzero(np.repeat(best, sizes) & (offset % 2 == 0))


def _compress(ids: np.ndarray, words: _Words, shortest: int, times: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Re-Pair: where the symbols begin that are left in the end, and all runs across boundaries of new symbols."""
    at, end, symbol = np.arange(len(ids)), np.arange(1, len(ids) + 1), ids
    joined = np.ones(len(ids), bool)  # whether the pair with the next symbol may occur again
    joined[-1:] = False
    left, runs, symbols = [], [_NONE], int(ids.max(initial=0)) + 1
    while len(at):
        live = np.flatnonzero(joined)
        _, number, often = np.unique(symbol[live] * symbols + symbol[live + 1], return_inverse=True, return_counts=True)
        pair = np.zeros(len(at), np.int64)
        pair[live] = number
        joined[live] = often[number] > 1  # a pair that occurs once never comes back
        if not joined.any():
            break
        times_seen = np.zeros(len(at), np.int64)
        times_seen[live] = often[number]
        pick = _picked(pair, times_seen, joined)
        rule, one, which = np.unique(pair[pick], return_index=True, return_inverse=True)
        sample = pick[one]
        whose, found = words.crossing(at[sample], at[sample + 1], end[sample + 1], shortest, times)
        if len(whose):
            # carry each run from the sample to all places of its symbol
            by_rule = np.argsort(which, kind="stable")
            places = np.bincount(which, minlength=len(rule))
            firsts = np.cumsum(places) - places
            copies = places[whose]
            k = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies) + np.repeat(firsts[whose], copies)
            shift = at[pick[by_rule[k]]] - np.repeat(at[sample[whose]], copies)
            runs.append(np.repeat(found, copies, axis=0) + np.stack([shift, shift, np.zeros_like(shift)], axis=1))
        symbol = symbol.copy()
        symbol[pick], end[pick], joined[pick] = symbols + which, end[pick + 1], joined[pick + 1]
        symbols += len(rule)
        keep = np.ones(len(at), bool)
        keep[pick + 1] = False
        at, end, symbol, joined = at[keep], end[keep], symbol[keep], joined[keep]
        alone = ~joined & ~np.concatenate([[False], joined[:-1]])
        left.append(at[alone])
        at, end, symbol, joined = at[~alone], end[~alone], symbol[~alone], joined[~alone]
    return np.sort(np.concatenate([*left, at])), runs


def find_runs(ids: np.ndarray, begins: np.ndarray, shortest: int, times: int) -> np.ndarray:
    """Maximal runs (start, end, smallest period) of the texts that begin at ``begins`` in ``ids``, ordered.

    Each text ends with an id that occurs nowhere else.
    """
    words = _Words(ids, (shortest + 3) // 6)
    at, runs = _compress(ids, words, shortest, times)
    ends = np.append(begins[1:], len(ids)) - 1
    text = np.searchsorted(begins, at, "right") - 1
    at, text = at[at < ends[text]], text[at < ends[text]]
    while len(at):
        last = np.append(text[1:] != text[:-1], True)
        end = np.where(last, ends[text], np.append(at[1:], 0))
        place = np.arange(len(at)) - np.searchsorted(text, text)
        left = np.flatnonzero((place % 2 == 0) & ~last)
        if not len(left):
            break
        runs.append(words.crossing(at[left], at[left + 1], end[left + 1], shortest, times)[1])
        at, text = at[place % 2 == 0], text[place % 2 == 0]
    found = np.concatenate(runs)
    # a run cut off at the end of a symbol lies within the whole run
    found = found[np.lexsort((-found[:, 1], found[:, 0], found[:, 2]))]
    reach = np.maximum.accumulate(found[:, 1] + found[:, 2] * (len(ids) + 1))
    found = found[np.diff(reach, prepend=-1) > 0]
    # multiples of a period give the same stretch
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(texts: list[list[bytes]], shortest: int, times: int) -> Iterator[tuple[list[dict], str]]:
    """Runs of each text, and its words without the repetitions."""
    number = defaultdict(count(len(texts)).__next__)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    begins = np.cumsum(sizes) - sizes
    ids = np.empty(int(sizes.sum()), np.int64)
    for i, (words, at) in enumerate(zip(texts, begins.tolist(), strict=True)):
        ids[at : at + len(words)] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        ids[at + len(words)] = i
    runs = find_runs(ids, begins, shortest, times)
    of_text = np.searchsorted(runs[:, 0], np.append(begins, len(ids))).tolist()
    for i, words in enumerate(texts):
        spans = (runs[of_text[i] : of_text[i + 1]] - [begins[i], begins[i], 0]).tolist()
        if spans:
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, [s + q for s, _, q in spans], 1)
            np.add.at(change, [e for _, e, _ in spans], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        yield [{"start": s, "length": e - s, "period": q} for s, e, q in spans], b" ".join(words).decode()


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 24, times: int = 3) -> DataFrame:
    """Find passages of at least ``shortest`` words that repeat their first words ``times`` times or more.

    Returns one row per document: id, ``runs`` (``start``, ``length`` and smallest ``period`` in words, numbered from 0,
    ordered by start and period) and ``collapsed`` (the text's words joined by single spaces; of each run only
    the first period stays). Words are separated by ASCII white space. NULL and blank texts have no runs and an
    empty ``collapsed``; repeated rows are documents of their own; other columns are ignored. ``shortest`` and
    ``times`` must be 3 or more.
    """
    if min(shortest, times) < 3:
        raise ValueError("shortest and times must be 3 or more")
    span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            runs, text = zip(*_collapse(texts, shortest, times), strict=True)
            out = [pa.array(ids, kind), pa.array(runs, pa.list_(span)), pa.array(text, pa.string())]
            return pa.RecordBatch.from_arrays(out, names=["id", "runs", "collapsed"])

        for batch in batches:
            kind = batch.column(0).type
            ids, texts, size = [], [], 0
            for i, text in zip(*batch.columns, strict=True):
                ids.append(i.as_py())
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1])
                if size > BATCH_WORDS:
                    yield flush()
                    ids, texts, size = [], [], 0
            if texts:
                yield flush()

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def strongest(runs: Column) -> Column:
    """The run with the most repetitions; the earliest, then the one with the smallest period, among equals."""
    def more(a: Column, b: Column) -> Column:
        return b["length"] * a["period"] > a["length"] * b["period"]

    return F.aggregate(runs, F.try_element_at(runs, F.lit(1)), lambda a, b: F.when(more(a, b), b).otherwise(a))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Summary of ``find_repeats`` to compare corpora by: number of runs, the strongest one, and digests.

    ``exponent_milli`` says how often the strongest run repeats its period, in thousandths. ``runs_sha256`` covers a line
    ``start,length,period`` for each run, ``collapsed_sha256`` the collapsed text. Documents without runs have NULLs
    in the columns of the strongest one.
    """
    found = find_repeats(docs, id_col, text_col).withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
