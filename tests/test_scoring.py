"""Score tables that are kept up to date, scores from positives alone, and words that tell types apart."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from storetag.operators.keywords import type_keywords
from storetag.plans import text as T


def _entropy(counts):
    n = sum(counts)
    return -sum(c / n * math.log(c / n) for c in counts if c)


def test_type_keywords_match_brute_force(spark, sf001):
    # made-up stores for the test: "tea" and "cup" tell types apart, "shop" does not
    rows = [("a", ["shop", "tea"])] * 20 + [("b", ["shop", "cup"])] * 15 + [("c", ["shop"])] * 5 + [("c", ["cup", "x"])] * 10
    stores = spark.createDataFrame(rows, "storetype string, words array<string>")
    want = {}
    for w in ("tea", "cup", "x"):
        parts = defaultdict(Counter)
        for kind, words in rows:
            parts[w in words][kind] += 1
        sizes = [sum(p.values()) for p in parts.values()]
        after = sum(_entropy(p.values()) * n for p, n in zip(parts.values(), sizes)) / len(rows)
        want[w] = (sizes[list(parts).index(True)], round((_entropy(Counter(k for k, _ in rows).values()) - after) / _entropy(sizes), 9))
    got = {r.word: (r.stores, round(r.gain_ratio, 9)) for r in type_keywords(stores).collect()}
    assert got == want
    assert type_keywords(stores.limit(0)).count() == 0
    assert len(type_keywords(stores, dropped=0.4).collect()) == 2
    assert T.type_keywords(spark, sf001).filter((F.col("stores") < 10) | F.isnan("gain_ratio")).count() == 0
