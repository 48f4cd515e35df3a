"""Repeating passages against a check of every period at every place."""

import hashlib

import numpy as np
import pytest

from storetag.llm import repeats


def expected(words: list[bytes], shortest: int, times: int) -> list[tuple[int, int, int]]:
    """All maximal runs, by trying every period from the smallest on."""
    out, seen = [], set()
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(shortest, times * q) and (i, j + q) not in seen:
                seen.add((i, j + q))
                out.append((i, j + q - i, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def made_up(seed: int) -> list[str | None]:
    """Made-up texts of few words with loops, loops in loops, and copies of other texts."""
    draw, texts = np.random.default_rng(seed), [None, "", " \n", "one", "a " * 500, "a b " * 77 + "a", ("a " * 30 + "b ") * 9]
    for _ in range(60):
        words = list(draw.choice(list("abcdé"[: draw.integers(1, 6)]), draw.integers(1, 90)))
        for _ in range(draw.integers(0, 4)):
            at, size = draw.integers(0, len(words)), draw.integers(1, 12)
            words[at:at] = (words[at : at + size] or ["z"]) * int(draw.integers(2, 8))
        texts.append("\t".join(words))
    return texts + texts[20:30] + [f"{a} x {b}" for a, b in zip(texts[30:40], texts[40:50], strict=True)]


@pytest.mark.parametrize(("shortest", "times"), [(24, 3), (3, 3), (9, 4), (15, 3)])
def test_runs_equal_brute_force(shortest, times):
    total = 0
    for seed in range(8):
        texts = [(t or "").encode().split() for t in made_up(seed)]
        for words, (runs, collapsed) in zip(texts, repeats._collapse(texts, shortest, times), strict=True):
            want = expected(words, shortest, times)
            assert [(r["start"], r["length"], r["period"]) for r in runs] == want
            gone = {i for s, n, q in want for i in range(s + q, s + n)}
            assert collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
            total += len(want)
    assert total > 100


def test_summary_of_documents(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_WORDS", 50)
    texts = made_up(9)
    table = spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, id int")
    rows = repeats.repeated_passages(table).collect()
    want = []
    for i, text in enumerate(texts):
        runs = expected((text or "").encode().split(), 24, 3)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        want.append((i // 2, len(runs), *best, best[1] and 1000 * best[1] // best[2], hashlib.sha256(lines.encode()).hexdigest()))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:7]) for r in rows)
    assert repeats.repeated_passages(table.limit(0)).count() == 0


def test_very_long_texts():
    words = [b"a"] * 300_000 + [b"b", b"c"] * 100_000
    runs, collapsed = next(repeats._collapse([words], 24, 3))
    assert [tuple(r.values()) for r in runs] == [(0, 300_000, 1), (300_000, 200_000, 2)]
    assert collapsed == "a b c"
