-- Segmented store names without stop words, joined by spaces; all words when none survive.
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
), stops AS (
  SELECT coalesce(list(DISTINCT w), []::VARCHAR[]) AS s FROM (
    SELECT regexp_replace(word, '^[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS w,
           regexp_replace(kind, '^[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS k
    FROM lexicon) WHERE k = 'stop' AND w <> ''
), toks AS (
  SELECT id, regexp_extract_all(c, (SELECT p FROM pat)) AS t FROM cleaned
), kept AS (
  SELECT id, t, list_filter(t, lambda x: NOT list_contains(stops.s, x)) AS k FROM toks, stops
)
SELECT id, array_to_string(CASE WHEN len(k) > 0 THEN k ELSE t END, ' ') AS words FROM kept
