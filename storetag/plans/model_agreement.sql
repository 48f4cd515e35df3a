-- How often two models give the same flag; pairs without a common id have zero cells.
WITH uniq AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY model, id) AS n FROM model_scores) WHERE n = 1
), c AS (
  SELECT a.model AS model_a, b.model AS model_b, 'plant' AS label, count(*) FILTER (WHERE (a.plant IS NOT NULL AND NOT isnan(a.plant)) AND (b.plant IS NOT NULL AND NOT isnan(b.plant))) AS cells,
    count(*) FILTER (WHERE (a.plant IS NOT NULL AND NOT isnan(a.plant)) AND (b.plant IS NOT NULL AND NOT isnan(b.plant)) AND (CASE WHEN (a.plant IS NOT NULL AND NOT isnan(a.plant)) AND a.plant > 0.5 THEN 1 ELSE 0 END) = (CASE WHEN (b.plant IS NOT NULL AND NOT isnan(b.plant)) AND b.plant > 0.5 THEN 1 ELSE 0 END)) AS agree
  FROM uniq a JOIN uniq b ON a.id = b.id AND a.model < b.model GROUP BY a.model, b.model
  UNION ALL SELECT a.model AS model_a, b.model AS model_b, 'juice' AS label, count(*) FILTER (WHERE (a.juice IS NOT NULL AND NOT isnan(a.juice)) AND (b.juice IS NOT NULL AND NOT isnan(b.juice))) AS cells,
    count(*) FILTER (WHERE (a.juice IS NOT NULL AND NOT isnan(a.juice)) AND (b.juice IS NOT NULL AND NOT isnan(b.juice)) AND (CASE WHEN (a.juice IS NOT NULL AND NOT isnan(a.juice)) AND a.juice > 0.5 THEN 1 ELSE 0 END) = (CASE WHEN (b.juice IS NOT NULL AND NOT isnan(b.juice)) AND b.juice > 0.5 THEN 1 ELSE 0 END)) AS agree
  FROM uniq a JOIN uniq b ON a.id = b.id AND a.model < b.model GROUP BY a.model, b.model
  UNION ALL SELECT a.model AS model_a, b.model AS model_b, 'protein' AS label, count(*) FILTER (WHERE (a.protein IS NOT NULL AND NOT isnan(a.protein)) AND (b.protein IS NOT NULL AND NOT isnan(b.protein))) AS cells,
    count(*) FILTER (WHERE (a.protein IS NOT NULL AND NOT isnan(a.protein)) AND (b.protein IS NOT NULL AND NOT isnan(b.protein)) AND (CASE WHEN (a.protein IS NOT NULL AND NOT isnan(a.protein)) AND a.protein > 0.5 THEN 1 ELSE 0 END) = (CASE WHEN (b.protein IS NOT NULL AND NOT isnan(b.protein)) AND b.protein > 0.5 THEN 1 ELSE 0 END)) AS agree
  FROM uniq a JOIN uniq b ON a.id = b.id AND a.model < b.model GROUP BY a.model, b.model
  UNION ALL SELECT a.model AS model_a, b.model AS model_b, 'flavored' AS label, count(*) FILTER (WHERE (a.flavored IS NOT NULL AND NOT isnan(a.flavored)) AND (b.flavored IS NOT NULL AND NOT isnan(b.flavored))) AS cells,
    count(*) FILTER (WHERE (a.flavored IS NOT NULL AND NOT isnan(a.flavored)) AND (b.flavored IS NOT NULL AND NOT isnan(b.flavored)) AND (CASE WHEN (a.flavored IS NOT NULL AND NOT isnan(a.flavored)) AND a.flavored > 0.5 THEN 1 ELSE 0 END) = (CASE WHEN (b.flavored IS NOT NULL AND NOT isnan(b.flavored)) AND b.flavored > 0.5 THEN 1 ELSE 0 END)) AS agree
  FROM uniq a JOIN uniq b ON a.id = b.id AND a.model < b.model GROUP BY a.model, b.model
  UNION ALL SELECT a.model AS model_a, b.model AS model_b, 'tea' AS label, count(*) FILTER (WHERE (a.tea IS NOT NULL AND NOT isnan(a.tea)) AND (b.tea IS NOT NULL AND NOT isnan(b.tea))) AS cells,
    count(*) FILTER (WHERE (a.tea IS NOT NULL AND NOT isnan(a.tea)) AND (b.tea IS NOT NULL AND NOT isnan(b.tea)) AND (CASE WHEN (a.tea IS NOT NULL AND NOT isnan(a.tea)) AND a.tea > 0.5 THEN 1 ELSE 0 END) = (CASE WHEN (b.tea IS NOT NULL AND NOT isnan(b.tea)) AND b.tea > 0.5 THEN 1 ELSE 0 END)) AS agree
  FROM uniq a JOIN uniq b ON a.id = b.id AND a.model < b.model GROUP BY a.model, b.model
  UNION ALL SELECT a.model AS model_a, b.model AS model_b, 'carbonated' AS label, count(*) FILTER (WHERE (a.carbonated IS NOT NULL AND NOT isnan(a.carbonated)) AND (b.carbonated IS NOT NULL AND NOT isnan(b.carbonated))) AS cells,
    count(*) FILTER (WHERE (a.carbonated IS NOT NULL AND NOT isnan(a.carbonated)) AND (b.carbonated IS NOT NULL AND NOT isnan(b.carbonated)) AND (CASE WHEN (a.carbonated IS NOT NULL AND NOT isnan(a.carbonated)) AND a.carbonated > 0.5 THEN 1 ELSE 0 END) = (CASE WHEN (b.carbonated IS NOT NULL AND NOT isnan(b.carbonated)) AND b.carbonated > 0.5 THEN 1 ELSE 0 END)) AS agree
  FROM uniq a JOIN uniq b ON a.id = b.id AND a.model < b.model GROUP BY a.model, b.model
  UNION ALL SELECT a.model AS model_a, b.model AS model_b, 'coffee' AS label, count(*) FILTER (WHERE (a.coffee IS NOT NULL AND NOT isnan(a.coffee)) AND (b.coffee IS NOT NULL AND NOT isnan(b.coffee))) AS cells,
    count(*) FILTER (WHERE (a.coffee IS NOT NULL AND NOT isnan(a.coffee)) AND (b.coffee IS NOT NULL AND NOT isnan(b.coffee)) AND (CASE WHEN (a.coffee IS NOT NULL AND NOT isnan(a.coffee)) AND a.coffee > 0.5 THEN 1 ELSE 0 END) = (CASE WHEN (b.coffee IS NOT NULL AND NOT isnan(b.coffee)) AND b.coffee > 0.5 THEN 1 ELSE 0 END)) AS agree
  FROM uniq a JOIN uniq b ON a.id = b.id AND a.model < b.model GROUP BY a.model, b.model
  UNION ALL SELECT a.model AS model_a, b.model AS model_b, 'water' AS label, count(*) FILTER (WHERE (a.water IS NOT NULL AND NOT isnan(a.water)) AND (b.water IS NOT NULL AND NOT isnan(b.water))) AS cells,
    count(*) FILTER (WHERE (a.water IS NOT NULL AND NOT isnan(a.water)) AND (b.water IS NOT NULL AND NOT isnan(b.water)) AND (CASE WHEN (a.water IS NOT NULL AND NOT isnan(a.water)) AND a.water > 0.5 THEN 1 ELSE 0 END) = (CASE WHEN (b.water IS NOT NULL AND NOT isnan(b.water)) AND b.water > 0.5 THEN 1 ELSE 0 END)) AS agree
  FROM uniq a JOIN uniq b ON a.id = b.id AND a.model < b.model GROUP BY a.model, b.model
  UNION ALL SELECT a.model AS model_a, b.model AS model_b, 'special' AS label, count(*) FILTER (WHERE (a.special IS NOT NULL AND NOT isnan(a.special)) AND (b.special IS NOT NULL AND NOT isnan(b.special))) AS cells,
    count(*) FILTER (WHERE (a.special IS NOT NULL AND NOT isnan(a.special)) AND (b.special IS NOT NULL AND NOT isnan(b.special)) AND (CASE WHEN (a.special IS NOT NULL AND NOT isnan(a.special)) AND a.special > 0.5 THEN 1 ELSE 0 END) = (CASE WHEN (b.special IS NOT NULL AND NOT isnan(b.special)) AND b.special > 0.5 THEN 1 ELSE 0 END)) AS agree
  FROM uniq a JOIN uniq b ON a.id = b.id AND a.model < b.model GROUP BY a.model, b.model
), models AS (SELECT DISTINCT model FROM uniq),
labels AS (SELECT unnest(['plant', 'juice', 'protein', 'flavored', 'tea', 'carbonated', 'coffee', 'water', 'special']) AS label)
SELECT a.model AS model_a, b.model AS model_b, l.label, coalesce(c.cells, 0)::BIGINT AS cells, coalesce(c.agree, 0)::BIGINT AS agree,
  CASE WHEN c.cells > 0 THEN c.agree / c.cells END AS rate
FROM models a JOIN models b ON a.model < b.model CROSS JOIN labels l
LEFT JOIN c ON c.model_a = a.model AND c.model_b = b.model AND c.label = l.label
