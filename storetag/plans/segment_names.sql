-- Cleaned store names split into words: longest dictionary word first, else an ASCII run, else one character.
WITH lex AS (
  SELECT DISTINCT regexp_replace(word, '^[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS word
  FROM lexicon
), pat AS (
  SELECT '(?:' || string_agg('\Q' || word || '\E', '|' ORDER BY length(word) DESC, word) || '|[A-Za-z0-9]+|[^\s])' AS p
  FROM lex WHERE word <> ''
), p1 AS (
  SELECT id, regexp_replace(name, '\(.*?\)|[^a-zA-Z0-9一-龥]|丨', ' ', 'g') AS c FROM stores
), p2 AS (
  SELECT id, regexp_replace(regexp_replace(c, '([一-龥])[xX]([一-龥])', '\1 \2', 'g'),
                            '([一-龥])[xX]([一-龥])', '\1 \2', 'g') AS c FROM p1
), cleaned AS (
  SELECT id, regexp_replace(regexp_replace(c, '([A-Z])x([A-Z])', '\1 \2', 'g'), '([A-Z])x([A-Z])', '\1 \2', 'g') AS c
  FROM p2
)
SELECT id, regexp_extract_all(c, (SELECT p FROM pat)) AS tokens FROM cleaned
