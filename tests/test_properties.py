"""Property tests on random inputs, each batch of examples checked in one Spark job."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storetag.operators import augment as A
from storetag.operators import text as TX

# Characters that exercise every cleaning rule: brackets, separators, capitals, CJK, emoji, line breaks.
ALPHABET = list("()（）xXAB ab7-丨中店茶\n\r") + ["🍵", "é", "　"]

PASS_1 = re.compile(r"\([^\n]*?\)|[^a-zA-Z0-9一-龥]|丨")
PASS_2 = re.compile(r"(?<=[一-龥])[xX](?=[一-龥])|(?<=[A-Z])x(?=[A-Z])")


def clean_in_python(s: str) -> str:
    return PASS_2.sub(" ", PASS_1.sub(" ", s))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=200))
def test_clean_text_matches_python_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(TX.clean_text("t")).collect()]
    assert got == [clean_in_python(t) for t in texts]
    assert all(len(g) <= len(t) for g, t in zip(got, texts))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["好", "茶", "店", "超市", "a", "b"]), max_size=25), min_size=1, max_size=100))
def test_random_swap_keeps_the_words(spark, lists):
    df = spark.createDataFrame([(f"r{i}", w) for i, w in enumerate(lists)], "id string, words array<string>")
    out = df.select("words", A.random_swap(F.col("words"), F.col("id"), F.lit(1)).alias("o")).collect()
    for r in out:
        assert Counter(r["o"]) == Counter(r["words"])
        n = max(1, int(0.1 * len(r["words"])))
        assert sum(a != b for a, b in zip(r["o"], r["words"])) <= 2 * n
