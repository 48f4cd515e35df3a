-- The three nearest other words of each word by cosine similarity (ties by word).
WITH v AS (SELECT word, vector::DOUBLE[] AS v FROM word_vectors
           WHERE vector IS NOT NULL AND list_max(list_transform(vector, lambda x: abs(x))) > 0),
p AS (SELECT a.word, b.word AS "similar",
             list_dot_product(a.v, b.v) / sqrt(list_dot_product(a.v, a.v)) / sqrt(list_dot_product(b.v, b.v)) AS cosine
      FROM v a JOIN v b ON a.word <> b.word AND len(a.v) = len(b.v)),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY cosine DESC, "similar") AS rank FROM p)
SELECT word, rank::INT AS rank, "similar", cosine FROM r WHERE rank <= 3
