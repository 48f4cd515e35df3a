-- 20 percent holdout of the labeled ids with seed 23.
WITH ids AS (SELECT DISTINCT id FROM labeled_stores), r AS (
  SELECT id, row_number() OVER (ORDER BY ('0x' || substr(md5('23:' || id), 1, 8))::UBIGINT, id) - 1 AS rk, count(*) OVER () AS n FROM ids
)
SELECT id, CASE WHEN rk >= n - ceil(0.2 * n) THEN 'holdout' ELSE 'train' END AS split FROM r
