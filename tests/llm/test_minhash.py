"""Similar documents against a comparison of every pair of whole sets."""

import numpy as np

from storetag.llm import minhash


def expected(rows: list[tuple[int, str | None]], shingle: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    return sorted((i, len(s), least[r], i == least[r]) for (i, _), s, r in zip(rows, sets, root, strict=True))


def made_up() -> list[tuple[int, str | None]]:
    """Made-up texts: families of edited copies whose members are partly similar enough, and odd ones."""
    draw, texts = np.random.default_rng(6), [None, "", " \t", "one two", "One  two", "a b c d e", "A b c d e f"]
    for family in range(6):
        words = [f"w{k}" for k in draw.integers(0, 500, 150)]
        for _ in range(40 if family else 150):
            copy = list(words)
            for at in draw.integers(0, len(copy), draw.integers(0, 6)):
                copy[at] = f"x{draw.integers(0, 9999)}"
            texts.append(" ".join(copy))
    return [(int(i) * 3 + 5, t) for i, t in zip(draw.permutation(len(texts) + 20), texts + texts[:20], strict=True)]


def found(spark, rows, **how):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, digest string, node int")
    return sorted(map(tuple, minhash.similar_sets(table, **how).collect()))


def test_groups_equal_brute_force(spark, monkeypatch):
    rows = made_up()
    want = expected(rows, 5, 85)
    assert 20 < len({r[2] for r in want}) < len(rows) - 50
    assert found(spark, rows) == want
    monkeypatch.setattr(minhash, "TILE", 3000)
    monkeypatch.setattr(minhash, "LEADERS", 1)  # leaves more to the tiles
    assert found(spark, rows) == want


def test_estimate_follows_similarity():
    draw = np.random.default_rng(7)
    values = draw.integers(0, 2**63, 4000, dtype=np.uint64)
    for same in (500, 900, 1000):
        a, b = np.sort(values[:1000]), np.sort(values[1000 - same : 2000 - same])
        sketch = minhash.registers([a, b])
        guess = minhash.maybe_similar(sketch[:1], np.array([1000]), sketch[1:], np.array([1000]), 50 if same > 500 else 20)[0]
        assert abs(guess - same / (2000 - same)) < 0.15
    parts = minhash.registers([values[:1500], values[1500:]])
    assert (parts.max(axis=0) == minhash.registers([values])[0]).all()  # sketches of parts merge


def test_nothing_to_group(spark):
    assert found(spark, []) == []
    assert found(spark, [(2, None), (1, " ")]) == [(1, 0, 1, True), (2, 0, 2, True)]


def test_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(50)))
    rows = [(3, text), (3, text), (3, "other words"), (None, text + " x"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, minhash.similar_sets(table).select("doc_id", "component_id").collect())) == sorted(
        f"Row(doc_id={i}, component_id={c})" for i, c in [(3, 3), (3, 3), (3, 3), (None, 3), (None, None)])
