"""Nearest words: exact search against brute force in DuckDB, approximate search recall."""

from storetag.operators import neighbors as N
from storetag.plans import text as T
from storetag.sources.tables import Tables
from tests.oracle import assert_same, spark_rows

EXACT_SQL = """
WITH v AS (SELECT word, vector::DOUBLE[] AS v FROM word_vectors
           WHERE vector IS NOT NULL AND list_max(list_transform(vector, lambda x: abs(x))) > 0),
p AS (SELECT a.word, b.word AS "similar",
             list_dot_product(a.v, b.v) / sqrt(list_dot_product(a.v, a.v)) / sqrt(list_dot_product(b.v, b.v)) AS cosine
      FROM v a JOIN v b ON a.word <> b.word AND len(a.v) = len(b.v)),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY cosine DESC, "similar") AS rank FROM p)
SELECT word, rank::INT AS rank, "similar", cosine FROM r WHERE rank <= 3
"""


def test_similar_words_exact(spark, sf001):
    assert_same(T.similar_words(spark, sf001), EXACT_SQL, sf001)


def test_similar_words_approx_recall(spark, sf001):
    exact = {(r["word"], r["similar"]) for r in T.similar_words(spark, sf001).collect()}
    approx = T.similar_words_approx(spark, sf001).collect()
    got = {(r["word"], r["similar"]) for r in approx}
    assert len(exact & got) / len(exact) >= 0.9
    assert all(r["word"] != r["similar"] for r in approx)


def test_similar_words_approx_split_cells(spark, sf001):
    exact = {(r["word"], r["similar"]) for r in T.similar_words(spark, sf001).collect()}
    vectors = Tables(spark, sf001).word_vectors
    approx = N.similar_words_approx(vectors, block_rows=16).collect()
    got = {(r["word"], r["similar"]) for r in approx}
    assert len(exact & got) / len(exact) >= 0.9
    keys = [(r["word"], r["rank"]) for r in approx]
    assert len(keys) == len(set(keys))


def test_exact_search_does_not_depend_on_blocks(spark, sf001):
    vectors = Tables(spark, sf001).word_vectors
    assert spark_rows(N.similar_words(vectors, block_rows=500)) == spark_rows(N.similar_words(vectors))
