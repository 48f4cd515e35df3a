-- Exact 80/10/10 split with seed 2023.
WITH d AS (SELECT DISTINCT * FROM labeled_stores), r AS (
  SELECT *, row_number() OVER (ORDER BY ('0x' || substr(md5('2023:' || id), 1, 8))::UBIGINT, name ASC NULLS FIRST, storetype ASC NULLS FIRST, plant_clean ASC NULLS FIRST, fruit_vegetable_clean ASC NULLS FIRST, protein_clean ASC NULLS FIRST, flavored_clean ASC NULLS FIRST, tea_clean ASC NULLS FIRST, carbonated_clean ASC NULLS FIRST, coffee_clean ASC NULLS FIRST, water_clean ASC NULLS FIRST, special_uses_clean ASC NULLS FIRST, id) - 1 AS rk,
         count(*) OVER () AS n
  FROM d
), s AS (
  SELECT * EXCLUDE (rk, n, h, v),
    CASE WHEN rk < n - h THEN 'train' WHEN rk < n - h + v THEN 'valid' ELSE 'test' END AS split
  FROM (SELECT *, round_even(0.2 * n, 0) AS h, round_even(round_even(0.2 * n, 0) * 0.5, 0) AS v FROM r)
)
SELECT * FROM s
