"""Spelling variants against a comparison of every word with every other."""

from collections import Counter

import numpy as np

from storetag.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing one character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(texts: list[str | None], shortest: int, least: int, times: int) -> dict:
    count = Counter(w for t in texts for w in spelling.letter_runs(t) if len(w) >= shortest)
    count = {w: n for w, n in count.items() if n >= least}
    near = {w: [x for x in count if one_edit(w, x)] for w in count}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-count[x], x), default=None)
        form[w] = best if best and count[best] >= times * count[w] else None
    out = {}
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, count[w], len(near[w]), count[form[w]] if form[w] else None)
    return out


def check(spark, texts, **how):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    rows = spelling.spelling_variants(table, **how).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(rows) == len(found)
    assert found == expected(texts, how.get("shortest", 7), how.get("least", 2), how.get("times", 10))
    return found


def test_variants_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(4)
    # made up: few letters, so that many words are near each other
    words = ["".join(draw.choice(list("abÀ"), size)) for size in draw.integers(4, 9, 400)]
    texts = [" ".join(draw.choice(words, 60)) for _ in range(30)] + [None, "", "...", " ".join(words[:5] * 200), "x" * 3000, "x" * 2999 + "y"]
    assert len(check(spark, texts, shortest=4, least=1, times=2)) > 200
    monkeypatch.setattr(spelling, "TASK_ROWS", 50)  # large groups are dealt over tasks
    monkeypatch.setattr(spelling, "ASKING", 7)
    check(spark, texts, shortest=4, least=1, times=2)


def test_forms_are_followed_to_the_root(spark):
    texts = ["Harbour " * 1000, "harbor " * 90 + "HARBÖUR", "harbor", "harbours harbours 9harbou9 harbouurs harbouurs", "short short shirt"]
    found = check(spark, texts, shortest=6, least=1, times=10)
    assert found["harbor"][:2] == ("harbour", "harbour")
    assert found["harbours"][1] == "harbour"


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(1, None), (2, "12 !")], "doc_id long, text string")).count() == 0
