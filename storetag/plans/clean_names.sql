-- Store names with bracketed text, symbols and separator letters blanked.
-- Each separator rule runs twice because adjacent matches share a neighbour.
WITH p1 AS (
  SELECT id, name, regexp_replace(name, '\(.*?\)|[^a-zA-Z0-9一-龥]|丨', ' ', 'g') AS c FROM stores
), p2 AS (
  SELECT id, name, regexp_replace(regexp_replace(c, '([一-龥])[xX]([一-龥])', '\1 \2', 'g'),
                                  '([一-龥])[xX]([一-龥])', '\1 \2', 'g') AS c FROM p1
)
SELECT id, name, regexp_replace(regexp_replace(c, '([A-Z])x([A-Z])', '\1 \2', 'g'),
                                '([A-Z])x([A-Z])', '\1 \2', 'g') AS clean_name
FROM p2
