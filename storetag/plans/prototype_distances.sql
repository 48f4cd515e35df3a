-- Euclidean distance of each word vector to each lexicon kind's mean vector.
WITH pts AS (SELECT word, vector::DOUBLE[] AS v FROM word_vectors WHERE vector IS NOT NULL AND len(vector) = 32),
lex AS (
  SELECT DISTINCT
    regexp_replace(word, '^[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS word,
    regexp_replace(kind, '^[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS kind
  FROM lexicon
), members AS (
  SELECT l.kind, p.v FROM lex l JOIN pts p ON l.word = p.word WHERE l.word <> ''
), cells AS (
  SELECT kind, generate_subscripts(v, 1) AS i, unnest(v) AS x FROM members
), protos AS (
  SELECT kind, list(m ORDER BY i) AS p FROM (SELECT kind, i, avg(x) AS m FROM cells GROUP BY kind, i) GROUP BY kind
)
SELECT pts.word, protos.kind, list_distance(pts.v, protos.p) AS distance
FROM pts, protos
