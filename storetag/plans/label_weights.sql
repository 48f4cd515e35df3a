-- Positive rates of the training split.
WITH d AS (SELECT DISTINCT * FROM labeled_stores), r AS (
  SELECT *, row_number() OVER (ORDER BY ('0x' || substr(md5('2023:' || id), 1, 8))::UBIGINT, name ASC NULLS FIRST, storetype ASC NULLS FIRST, plant_clean ASC NULLS FIRST, fruit_vegetable_clean ASC NULLS FIRST, protein_clean ASC NULLS FIRST, flavored_clean ASC NULLS FIRST, tea_clean ASC NULLS FIRST, carbonated_clean ASC NULLS FIRST, coffee_clean ASC NULLS FIRST, water_clean ASC NULLS FIRST, special_uses_clean ASC NULLS FIRST, id) - 1 AS rk,
         count(*) OVER () AS n
  FROM d
), s AS (
  SELECT * EXCLUDE (rk, n, h, v),
    CASE WHEN rk < n - h THEN 'train' WHEN rk < n - h + v THEN 'valid' ELSE 'test' END AS split
  FROM (SELECT *, round_even(0.2 * n, 0) AS h, round_even(round_even(0.2 * n, 0) * 0.5, 0) AS v FROM r)
), t AS (SELECT * FROM s WHERE split = 'train' AND name IS NOT NULL AND name <> '' AND storetype IS NOT NULL AND storetype <> '')
SELECT 'plant_clean' AS flag, count(*)::BIGINT AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE plant_clean = 1) / count(*) END AS weight FROM t
UNION ALL SELECT 'fruit_vegetable_clean' AS flag, count(*)::BIGINT AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fruit_vegetable_clean = 1) / count(*) END AS weight FROM t
UNION ALL SELECT 'protein_clean' AS flag, count(*)::BIGINT AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE protein_clean = 1) / count(*) END AS weight FROM t
UNION ALL SELECT 'flavored_clean' AS flag, count(*)::BIGINT AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flavored_clean = 1) / count(*) END AS weight FROM t
UNION ALL SELECT 'tea_clean' AS flag, count(*)::BIGINT AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE tea_clean = 1) / count(*) END AS weight FROM t
UNION ALL SELECT 'carbonated_clean' AS flag, count(*)::BIGINT AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE carbonated_clean = 1) / count(*) END AS weight FROM t
UNION ALL SELECT 'coffee_clean' AS flag, count(*)::BIGINT AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE coffee_clean = 1) / count(*) END AS weight FROM t
UNION ALL SELECT 'water_clean' AS flag, count(*)::BIGINT AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE water_clean = 1) / count(*) END AS weight FROM t
UNION ALL SELECT 'special_uses_clean' AS flag, count(*)::BIGINT AS rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE special_uses_clean = 1) / count(*) END AS weight FROM t
