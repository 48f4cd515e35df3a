-- Proto and siamese scores added label by label.
WITH uniq AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY model, id) AS n FROM model_scores) WHERE n = 1
), a AS (SELECT * FROM uniq WHERE model = 'proto'), b AS (SELECT * FROM uniq WHERE model = 'siamese')
SELECT coalesce(a.id, b.id) AS id, CASE WHEN (a.plant IS NOT NULL AND NOT isnan(a.plant)) AND (b.plant IS NOT NULL AND NOT isnan(b.plant)) THEN a.plant + b.plant END AS sum_plant, CASE WHEN (a.juice IS NOT NULL AND NOT isnan(a.juice)) AND (b.juice IS NOT NULL AND NOT isnan(b.juice)) THEN a.juice + b.juice END AS sum_juice, CASE WHEN (a.protein IS NOT NULL AND NOT isnan(a.protein)) AND (b.protein IS NOT NULL AND NOT isnan(b.protein)) THEN a.protein + b.protein END AS sum_protein, CASE WHEN (a.flavored IS NOT NULL AND NOT isnan(a.flavored)) AND (b.flavored IS NOT NULL AND NOT isnan(b.flavored)) THEN a.flavored + b.flavored END AS sum_flavored, CASE WHEN (a.tea IS NOT NULL AND NOT isnan(a.tea)) AND (b.tea IS NOT NULL AND NOT isnan(b.tea)) THEN a.tea + b.tea END AS sum_tea, CASE WHEN (a.carbonated IS NOT NULL AND NOT isnan(a.carbonated)) AND (b.carbonated IS NOT NULL AND NOT isnan(b.carbonated)) THEN a.carbonated + b.carbonated END AS sum_carbonated, CASE WHEN (a.coffee IS NOT NULL AND NOT isnan(a.coffee)) AND (b.coffee IS NOT NULL AND NOT isnan(b.coffee)) THEN a.coffee + b.coffee END AS sum_coffee, CASE WHEN (a.water IS NOT NULL AND NOT isnan(a.water)) AND (b.water IS NOT NULL AND NOT isnan(b.water)) THEN a.water + b.water END AS sum_water, CASE WHEN (a.special IS NOT NULL AND NOT isnan(a.special)) AND (b.special IS NOT NULL AND NOT isnan(b.special)) THEN a.special + b.special END AS sum_special
FROM a FULL OUTER JOIN b ON a.id = b.id
