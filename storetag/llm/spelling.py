"""Spelling variants: rare words that are one letter away from a much commoner word.

Two words one edit apart agree in their first or in their second half, so only words that share a half meet. Each
such group is a sorted list (of words read backwards, where the second half is shared). A word is compared with
the whole list at once: the rows of its edit matrix, three cells wide, are computed once for each prefix that
neighbours in the list share, and a range of the list is skipped as soon as its prefix is more than one edit away.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetag.llm.frames import saved

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Rows of one task of the search, in expectation; larger groups are split.
TASK_ROWS = 100_000
#: Words compared with a list at the same time.
ASKING = 10_000
#: Distinct words that a task counts before it passes them on.
COUNTED = 200_000
#: Longer words are searched apart from the others, as the search takes a step for each letter.
LONG = 64


def letter_runs(text: str | None) -> list[str]:
    """Runs of Latin letters, with A-Z in lower case."""
    joined = "\n".join(_RUN.findall(text or ""))
    return joined.encode().lower().decode().split("\n") if joined else []


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = 7) -> DataFrame:
    """``word`` and ``n`` (occurrences in all whole texts) of words with ``shortest`` or more letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            words = [w for w in seen if len(w) >= shortest]
            out = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([seen[w] for w in words], pa.int64())], names=["word", "n"])
            seen.clear()
            return out

        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(letter_runs(text.as_py()))
                if len(seen) > COUNTED:
                    yield flush()
        yield flush()

    return docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _groups(words: DataFrame, shortest: int) -> DataFrame:
    """Rows of the search: ``key`` names a length and a half of a word; words that share it may be near.

    A group of length m holds words of m and m + 1 letters. Those of m letters ask for near words (``asks``). A large
    group is dealt over several tasks: each row is ``listed`` in one of them, and asks in all.
    """
    rows = words.select("word", "n", F.char_length("word").alias("size")).select("*", F.explode(F.array("size", F.col("size") - 1)).alias("m"))
    rows = rows.where(F.col("m") >= shortest).withColumn("head", F.xxhash64(F.expr("left(word, m div 2)")))
    rows = rows.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    part = F.when(F.col("backwards"), F.expr("right(word, m - m div 2)")).otherwise(F.expr("left(word, m div 2)"))
    rows = rows.withColumn("key", F.xxhash64("m", "backwards", part))
    # there is at most one such group for every TASK_ROWS rows
    large = rows.groupBy("key").count().where(F.col("count") > TASK_ROWS).select("key", F.ceil(F.col("count") / TASK_ROWS).cast("int").alias("parts"))
    rows = rows.join(F.broadcast(large), "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    listed = F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part")
    return rows.select("key", "part", "word", "n", "m", "head", "backwards", (F.col("size") == F.col("m")).alias("asks"), listed.alias("listed")).where("asks or listed")


class _Texts:
    """Texts as one array of characters."""

    def __init__(self, texts: list[str]):
        self.size = np.fromiter(map(len, texts), np.int64, len(texts))
        self.start = np.cumsum(self.size) - self.size
        self.letters = np.frombuffer("".join([*texts, "\0"]).encode("utf-32-le"), np.uint32)

    def at(self, which: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """Characters at ``place``; 0 outside the text."""
        inside = (place >= 0) & (place < self.size[which])
        return np.where(inside, self.letters[np.where(inside, self.start[which] + place, -1)], 0)


def _shared_prefixes(texts: _Texts, key: np.ndarray) -> np.ndarray:
    """For each text, how many characters it shares with the one before it; -1 where a new key begins."""
    shared = np.full(len(key), -1)
    same, depth = np.flatnonzero(key[1:] == key[:-1]) + 1, 0
    while len(same):
        shared[same] = depth
        c = texts.at(same, depth)
        same, depth = same[(c == texts.at(same - 1, depth)) & (c > 0)], depth + 1
    return shared


def one_edit_apart(asked: list[str], asked_key: np.ndarray, listed: list[str], listed_key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``asked``, place in ``listed``) of texts with equal keys that differ by exactly one edit.

    ``listed`` is sorted by key and text and holds no text twice under a key.
    """
    words, texts = _Texts(asked), _Texts(listed)
    shared = _shared_prefixes(texts, listed_key)
    low, high = (np.searchsorted(listed_key, asked_key, side) for side in ("left", "right"))
    who = np.flatnonzero(high > low)
    low, high = low[who], high[who]
    # cells of the edit matrix for prefixes of the asked word that are one shorter, equal and one longer
    row = np.tile(np.array([[2], [0], [1]], np.int8), len(who))
    found, depth = [(np.empty(0, np.int64),) * 2], 0
    while len(who):
        begins = shared <= depth
        cuts, rank = np.append(np.flatnonzero(begins), len(shared)), np.cumsum(begins) - 1
        first = rank[low]
        count = rank[high - 1] + 1 - first
        child = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
        who, row, low, high = np.repeat(who, count), np.repeat(row, count, axis=1), cuts[child], cuts[child + 1]
        ends = texts.size[low] == depth
        gap = words.size[who] - depth
        hit = np.flatnonzero(ends & (np.abs(gap) <= 1))
        hit = hit[row[gap[hit] + 1, hit] == 1]
        found.append((who[hit], low[hit]))
        c = texts.at(low, depth)
        new = np.empty_like(row)
        new[0] = np.minimum(row[0] + (c != words.at(who, depth - 1)), row[1] + 1)
        new[1] = np.minimum(np.minimum(row[1] + (c != words.at(who, depth)), row[2] + 1), new[0] + 1)
        new[2] = np.minimum(row[2] + (c != words.at(who, depth + 1)), new[1] + 1)
        on = ~ends & (new.min(axis=0) <= 1)
        who, row, low, high, depth = who[on], np.minimum(new[:, on], 2), low[on], high[on], depth + 1
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _search(rows: pa.Table) -> pa.Table:
    word, backwards = rows["word"].to_pylist(), rows["backwards"].to_numpy()
    key, m, head, n = (rows[c].to_numpy() for c in ("key", "m", "head", "n"))
    texts = [w[::-1] if b else w for w, b in zip(word, backwards.tolist(), strict=True)]
    keys = key.tolist()
    listed = np.array(sorted(np.flatnonzero(rows["listed"].to_numpy()).tolist(), key=lambda i: (keys[i], texts[i])), np.int64)
    asks = np.flatnonzero(rows["asks"].to_numpy())
    found = [(np.empty(0, np.int64),) * 2]
    for at in range(0, len(asks), ASKING):
        some = asks[at : at + ASKING]
        a, b = one_edit_apart([texts[i] for i in some], key[some], [texts[i] for i in listed], key[listed])
        found.append((some[a], listed[b]))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    # words that share both halves meet twice; they count where the first half is the key
    once = (head[a] == head[b]) != backwards[a]
    a, b = a[once], b[once]
    longer = ~rows["asks"].to_numpy()[b]  # these don't ask themselves
    a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
    return pa.table({"word": rows["word"].take(pa.array(a)), "near": rows["word"].take(pa.array(b)), "near_n": n[b]})


def near_words(words: DataFrame, shortest: int = 7) -> DataFrame:
    """All pairs (``word``, ``near``) of words one edit apart, in both directions, with ``near_n``."""
    rows = saved(_groups(words, shortest), "spelling-groups")
    tasks = max(1, -(-rows.count() // TASK_ROWS))
    task = F.pmod(F.xxhash64("key", "part"), F.lit(tasks))
    rows = rows.withColumn("task", F.when(F.col("m") > LONG, -1 - task).otherwise(task))
    return rows.groupBy("task").applyInArrow(_search, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` ends. Each step doubles the distance covered."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Group the spelling variants of all words of whole texts.

    Words are runs of Latin letters (A-Z in lower case) with ``shortest`` or more letters that occur ``least`` times or
    more. The form of a word is its commonest near word, the first in code-point order among equals, if that
    is ``times`` as common as the word. Returns one row per word: ``word``, ``form`` (or NULL), ``root`` (where
    following the forms ends; the word itself without a form), ``n``, ``n_near`` (how many words are near) and
    ``form_n``. NULL and empty texts have no words; repeated rows count each time; other columns are ignored.
    ``shortest`` must be 2 or more.
    """
    words = saved(count_words(docs, text_col, shortest).where(F.col("n") >= least), "spelling-words")
    best = near_words(words, shortest).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    near = words.join(best, "word", "left")
    has_form = -F.col("best.order") >= times * F.col("n")
    near = saved(near.select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.order")).alias("form_n"),
    ), "spelling-forms")
    roots = _roots(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
