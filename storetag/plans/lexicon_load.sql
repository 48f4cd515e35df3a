-- Dictionary words and kinds without surrounding white space, once each.
WITH t AS (
  SELECT regexp_replace(word, '^[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS word,
         regexp_replace(kind, '^[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS kind
  FROM lexicon
)
SELECT DISTINCT word, kind FROM t WHERE word <> ''
