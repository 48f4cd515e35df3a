"""Hot keys: one product and one store each hold about a third of the stock log.

The tables are made up for the test; results are compared with a brute-force computation.
"""

import random
import statistics

from pyspark.sql import functions as F

from storetag.functions.ranking import exact_median
from storetag.operators import prepare as P
from storetag.vocab import LABELS


def _tables(spark):
    rng = random.Random(7)
    stores = [(f"s{i:03d}", f"店{i}", "高德,腾讯" if i % 2 else "百度", "渠道", ["超市", "", None, "便利店 "][i % 4],
               "省", "市", None) for i in range(60)]
    skus = [(f"k{j:02d}", None if j == 5 else f"品{j}", None, None, LABELS[j % 9] if j % 7 else " " + LABELS[0])
            for j in range(30)]
    skus += [skus[3], ("k04", "品4", None, None, LABELS[8])]
    log = []
    for n in range(3000):
        if n % 3 == 0:
            store, sku = f"s{rng.randrange(60):03d}", "k01"
        elif n % 3 == 1:
            store, sku = "s007", f"k{rng.randrange(32):02d}"
        else:
            store, sku = f"s{rng.randrange(64):03d}", f"k{rng.randrange(30):02d}"
        log.append((n, store, sku))
    log += log[:50]
    st = spark.createDataFrame(stores, "id string, name string, appcode string, channeltype_new string, "
                                       "category1_new string, state string, city string, updated_at timestamp")
    sk = spark.createDataFrame(skus, "sku_code string, sku_name string, brand_name string, series_name string, "
                                     "drink_label string")
    lg = spark.createDataFrame(log, "log_id long, store_id string, sku_code string").repartition(5)
    return stores, skus, log, st, sk, lg


def _brute_training_table(stores, skus, log):
    labeled = {(s[0], s[4]) for s in skus if s[1] is not None}
    by_store = {s[0]: s for s in stores}
    groups = {}
    for _, store, sku in log:
        if store not in by_store:
            continue
        s = by_store[store]
        storetype = s[4] or ""
        for code, label in labeled:
            if code == sku and storetype != "":
                groups.setdefault((s[0], s[1] or "", s[2] or "", storetype), set())
                if label:
                    groups[(s[0], s[1] or "", s[2] or "", storetype)].add(label)
    return {k[0]: (sorted(v), [int(lab in v) for lab in LABELS]) for k, v in groups.items()}


def test_training_table_under_hot_keys(spark):
    stores, skus, log, st, sk, lg = _tables(spark)
    got = {r["id"]: (r["drink_label"], r["labels_token"]) for r in
           P.training_table(P.training_extract(lg, sk, st)).collect()}
    assert got == _brute_training_table(stores, skus, log)


def test_orphans_under_hot_keys(spark):
    stores, skus, log, st, sk, lg = _tables(spark)
    ids = {s[0] for s in stores}
    codes = {s[0] for s in skus}
    want = {n for n, store, sku in log if store not in ids or sku not in codes}
    got = [r["log_id"] for r in P.stock_orphans(lg.withColumn("seen_at", F.current_timestamp())
                                                .withColumn("loaded_at", F.current_timestamp()), st, sk).collect()]
    assert sorted(got) == sorted(want)


def test_unknown_ids_are_orphans(spark):
    log = spark.createDataFrame([(1, None, "k"), (2, "s", None), (3, "s", "k"), (4, "x", "k"), (4, "x", "k")],
                                "log_id long, store_id string, sku_code string")
    log = log.withColumn("seen_at", F.current_timestamp()).withColumn("loaded_at", F.current_timestamp())
    stores, skus = spark.createDataFrame([("s",)], "id string"), spark.createDataFrame([("k",), ("k",)], "sku_code string")
    got = P.stock_orphans(log, stores, skus).select("log_id", "unknown_store", "unknown_sku").collect()
    assert sorted(map(tuple, got)) == [(1, True, False), (2, False, True), (4, True, False)]


def test_median_of_a_common_value_and_few_others(spark):
    rng = random.Random(3)
    values = {"zeros": [0.0] * 900 + [rng.random() for _ in range(101)], "even": [1.0, 2.0, 4.0, 8.0], "one": [5.0],
              "halves": [0.0] * 50 + [1.0] * 50, "spread": [rng.gauss(0, 1) for _ in range(1000)]}
    rows = [(g, v) for g, vs in values.items() for v in vs] + [("zeros", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    assert got == {g: statistics.median(vs) for g, vs in values.items()}
    assert exact_median(df.drop("g"), [], "v").first()["median"] == statistics.median(v for _, v in rows if v is not None)
