-- The threshold with the best F1 on training ids per model and label, found by trying each one on every cell.
WITH split AS (
WITH ids AS (SELECT DISTINCT id FROM labeled_stores), r AS (
  SELECT id, row_number() OVER (ORDER BY ('0x' || substr(md5('23:' || id), 1, 8))::UBIGINT, id) - 1 AS rk, count(*) OVER () AS n FROM ids
)
SELECT id, CASE WHEN rk >= n - ceil(0.2 * n) THEN 'holdout' ELSE 'train' END AS split FROM r
), uniq AS (
  SELECT * FROM model_scores QUALIFY count(*) OVER (PARTITION BY model, id) = 1
), lab AS (
  SELECT * FROM (SELECT DISTINCT * FROM labeled_stores) QUALIFY count(*) OVER (PARTITION BY id) = 1
), every AS (
  SELECT u.model, s.split, ['plant_clean', 'fruit_vegetable_clean', 'protein_clean', 'flavored_clean', 'tea_clean', 'carbonated_clean', 'coffee_clean', 'water_clean', 'special_uses_clean'][i + 1] AS label, [lab.plant_clean, lab.fruit_vegetable_clean, lab.protein_clean, lab.flavored_clean, lab.tea_clean, lab.carbonated_clean, lab.coffee_clean, lab.water_clean, lab.special_uses_clean][i + 1] AS flag,
    [u.plant, u.juice, u.protein, u.flavored, u.tea, u.carbonated, u.coffee, u.water, u.special][i + 1] AS raw
  FROM uniq u JOIN lab ON u.id = lab.id JOIN split s ON s.id = u.id CROSS JOIN range(9) r(i)
), cells AS (
  SELECT model, split, label, flag, CASE WHEN NOT isnan(raw) THEN raw END AS score FROM every WHERE flag IN (0, 1)
), tried AS (
  SELECT DISTINCT model, label, score AS t FROM cells WHERE split = 'train' AND score IS NOT NULL
  UNION SELECT DISTINCT model, label, 0.0 FROM cells WHERE split = 'train'
), points AS (
  SELECT model, label, t FROM tried UNION SELECT DISTINCT model, label, 0.5 FROM tried
), rated AS (
  SELECT p.model, p.label, p.t, c.split, coalesce(2 * count(*) FILTER (WHERE c.score > p.t AND flag = 1)
    / nullif(count(*) FILTER (WHERE c.score > p.t) + count(*) FILTER (WHERE flag = 1), 0), 0) AS f1
  FROM points p JOIN cells c ON p.model = c.model AND p.label = c.label GROUP BY ALL
), best AS (
  SELECT t.model, t.label, t.t, r.f1 FROM tried t JOIN rated r ON r.model = t.model AND r.label = t.label AND r.t = t.t AND r.split = 'train'
  QUALIFY row_number() OVER (PARTITION BY t.model, t.label ORDER BY r.f1 DESC, t.t DESC) = 1
)
SELECT b.model, b.label, b.t AS threshold, b.f1 AS train_f1, h.f1 AS holdout_f1, half.f1 AS holdout_f1_half
FROM best b LEFT JOIN rated h ON h.model = b.model AND h.label = b.label AND h.t = b.t AND h.split = 'holdout'
LEFT JOIN rated half ON half.model = b.model AND half.label = b.label AND half.t = 0.5 AND half.split = 'holdout'
