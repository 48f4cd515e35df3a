"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["stores", "sku_labels", "store_skus", "store_categories", "labeled_stores", "model_scores",
          "lexicon", "word_vectors", "token_vocab", "published_labels"]


def data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return round(v.timestamp() * 1_000_000)
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if type(v).__name__ == "Decimal":
        return norm(float(v), places)
    return v


def spark_rows(df, places: int = 6) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in df.collect())


def duck_rows(sql: str, data_dir: str, places: int = 6):
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x, places) for x in r) for r in cur.fetchall())


def assert_same(df, sql: str, data_dir: str, places: int = 6):
    cols, expected = duck_rows(sql, data_dir, places)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df, places)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(expected.values())}; "
                             f"missing {missing}; extra {extra}")
