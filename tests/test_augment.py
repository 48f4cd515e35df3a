"""Augmentation laws on made-up word lists, and row counts of the whole-table job."""

from collections import Counter

from pyspark.sql import functions as F

from storetag.operators import augment as A
from storetag.vocab import FLAG_COLUMNS

SYN = {"好": ["佳", "优"], "店": ["铺"], "茶": ["茗", "饮", "汤"]}


def _rows(spark):
    texts = [["好", "茶", "店", "好"], ["茶"], [], ["甲", "乙", "丙", "丁", "戊", "己", "庚", "辛", "壬", "癸", "子", "丑"]]
    data = [(f"r{i}", w, [SYN.get(x, []) for x in w]) for i, w in enumerate(texts)]
    return spark.createDataFrame(data, "id string, words array<string>, syns array<array<string>>")


def _variants(df, expr, v=5):
    ex = df.withColumn("variant", F.explode(F.sequence(F.lit(1), F.lit(v))))
    return ex.select("id", "words", expr(F.col("words"), F.col("id"), F.col("variant")).alias("out")).collect()


def test_random_swap_laws(spark):
    for r in _variants(_rows(spark), lambda w, k, v: A.random_swap(w, k, v, 2023, 0.1)):
        assert Counter(r["out"]) == Counter(r["words"])
        n = max(1, int(0.1 * len(r["words"])))
        assert sum(a != b for a, b in zip(r["out"], r["words"])) <= 2 * n
        if len(r["words"]) <= 1:
            assert r["out"] == r["words"]


def test_synonym_replace_laws(spark):
    for r in _variants(_rows(spark), lambda w, k, v: A.synonym_replace(w, F.col("syns"), k, v, 2023, 0.5)):
        w, out = r["words"], r["out"]
        assert len(out) == len(w)
        changed = set()
        for a, b in zip(w, out):
            assert a == b or b in SYN.get(a, [])
            if a != b:
                changed.add(a)
        for i in range(len(w)):
            for j in range(len(w)):
                if w[i] == w[j]:
                    assert out[i] == out[j]
        assert len(changed) <= max(1, int(0.5 * len(w)))


def test_synonym_insert_laws(spark):
    for r in _variants(_rows(spark), lambda w, k, v: A.synonym_insert(w, F.col("syns"), k, v, 2023, 0.3)):
        w, out = r["words"], r["out"]
        n = max(1, int(0.3 * len(w)))
        assert len(w) <= len(out) <= len(w) + n
        it = iter(out)
        assert all(any(x == y for y in it) for x in w)
        extra = Counter(out) - Counter(w)
        allowed = {s for x in w for s in SYN.get(x, [])}
        assert set(extra) <= allowed


def test_augment_row_counts(spark):
    df = _rows(spark)
    for c in ["storetype", *FLAG_COLUMNS]:
        df = df.withColumn(c, F.lit(1) if c != "storetype" else F.lit("t"))
    for num_aug, per_row in ((9, 7), (4, 5)):
        out = A.augment(df, num_aug=num_aug, carry=["storetype"]).collect()
        counts = Counter(r["id"] for r in out)
        assert counts["r2"] == 1
        assert all(counts[i] == per_row for i in ("r0", "r1", "r3"))
        assert all((r["variant"] == 0) == r["is_original"] for r in out)
        keys = [(r["id"], r["variant"]) for r in out]
        assert len(keys) == len(set(keys))
