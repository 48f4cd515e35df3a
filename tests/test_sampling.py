"""Splits, folds and few-shot samples: exact sizes, independence from partitioning, brute force."""

import hashlib

import pytest
from pyspark.sql import functions as F

from storetag.functions.exprs import seeded_hash_int
from storetag.operators import sampling as S
from storetag.vocab import FLAG_COLUMNS


def _labeled(spark, n, parts=1):
    rows = [(f"id{i:05d}", f"n{i % 7}", "超市" if i % 3 else None, *[(i >> j) & 1 for j in range(9)]) for i in range(n)]
    schema = "id string, name string, storetype string, " + ", ".join(f"{f} int" for f in FLAG_COLUMNS)
    return spark.createDataFrame(rows, schema).repartition(parts)


def test_seeded_hash_value(spark):
    v = spark.range(1).select(seeded_hash_int(2023, F.lit("7")).alias("h")).first()["h"]
    assert v == int(hashlib.md5(b"2023:7").hexdigest()[:8], 16) == 93497294


@pytest.mark.parametrize("n,expect", [(25, (20, 2, 3)), (1500, (1200, 150, 150))])
def test_split_sizes_and_stability(spark, n, expect):
    results = []
    for parts in (1, 7):
        out = S.split_train_valid_test(_labeled(spark, n, parts))
        counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
        assert (counts.get("train"), counts.get("valid"), counts.get("test")) == expect
        results.append(sorted((r["id"], r["split"]) for r in out.collect()))
    assert results[0] == results[1]


def test_split_brute_force(spark):
    df = _labeled(spark, 40, 3)
    rows = [r.asDict() for r in df.collect()]

    def u(i):
        return int(hashlib.md5(f"2023:{i}".encode()).hexdigest()[:8], 16)

    def key(r):
        nf = lambda v: (v is not None, v if v is not None else "")
        return (u(r["id"]), nf(r["name"]), nf(r["storetype"]), *[nf(r[f]) for f in FLAG_COLUMNS], r["id"])

    order = sorted(rows, key=key)
    n = len(order)
    hold = round(0.2 * n)
    valid = round(0.5 * hold)
    want = {r["id"]: ("train" if i < n - hold else "valid" if i < n - hold + valid else "test") for i, r in enumerate(order)}
    got = {r["id"]: r["split"] for r in S.split_train_valid_test(df).collect()}
    assert got == want


def test_kfold_sizes(spark):
    out = S.kfold_assign(_labeled(spark, 23, 4)).collect()
    by = {}
    for r in out:
        by.setdefault(r["fold"], []).append(r["id"])
    assert [len(by[f]) for f in range(1, 6)] == [5, 5, 5, 4, 4]
    assert max(by[1]) < min(by[2])


def _brute_support(rows, k, seed=2023):
    pool = sorted(rows, key=lambda r: (int(hashlib.md5(f"{seed}:{r['id']}".encode()).hexdigest()[:8], 16), r["id"]))
    counts = [0] * 9
    drawn = []
    for i in range(9):
        for r in list(pool):
            if counts[i] >= k:
                break
            if r[FLAG_COLUMNS[i]] == 1:
                drawn.append(r["id"])
                pool.remove(r)
                for j in range(9):
                    counts[j] += r[FLAG_COLUMNS[j]]
    return drawn


def test_support_sample_matches_brute_force(spark):
    df = _labeled(spark, 300, 4)
    rows = [r.asDict() for r in df.collect()]
    got = [r["id"] for r in S.support_sample(df, k=5).orderBy("draw_order").collect()]
    assert got == _brute_support(rows, 5)


def test_support_prune_rule(spark):
    schema = "id string, draw_order int, " + ", ".join(f"{f} int" for f in FLAG_COLUMNS)
    r1 = ("r1", 1, 1, 0, 0, 0, 0, 0, 0, 0, 0)
    r2 = ("r2", 2, 1, 1, 0, 0, 0, 0, 0, 0, 0)
    kept = [r["id"] for r in S.support_prune(spark.createDataFrame([r1, r2], schema), k=1).collect()]
    assert kept == ["r2"]


def test_support_prune_keeps_minimum(spark):
    df = _labeled(spark, 300, 2)
    support = S.support_sample(df, k=5)
    before = support.agg(*[F.sum(f).alias(f) for f in FLAG_COLUMNS]).first()
    after = S.support_prune(support, k=5).agg(*[F.sum(f).alias(f) for f in FLAG_COLUMNS]).first()
    for f in FLAG_COLUMNS:
        assert after[f] >= min(5, before[f])


def test_query_set_is_the_rest_of_the_pool(spark):
    df = _labeled(spark, 120, 3)
    support = S.support_sample(df, k=3)
    query = S.query_set(df, support)
    pool = S.support_pool(df)
    assert support.count() + query.count() == pool.count()
    assert query.join(support, "id").count() == 0
