-- Spread of every score column per model.
WITH per_model AS (SELECT model, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM model_scores GROUP BY model), c AS (
  SELECT model, 'plant' AS column, count(*) FILTER (WHERE plant IS NULL) AS nulls, count(*) FILTER (WHERE isnan(plant)) AS nans,
    min(CASE WHEN NOT isnan(plant) THEN plant END) AS min, max(CASE WHEN NOT isnan(plant) THEN plant END) AS max, avg(CASE WHEN NOT isnan(plant) THEN plant END) AS mean, stddev_samp(CASE WHEN NOT isnan(plant) THEN plant END) AS stddev, median(CASE WHEN NOT isnan(plant) THEN plant END) AS median
  FROM model_scores GROUP BY model
  UNION ALL SELECT model, 'juice' AS column, count(*) FILTER (WHERE juice IS NULL) AS nulls, count(*) FILTER (WHERE isnan(juice)) AS nans,
    min(CASE WHEN NOT isnan(juice) THEN juice END) AS min, max(CASE WHEN NOT isnan(juice) THEN juice END) AS max, avg(CASE WHEN NOT isnan(juice) THEN juice END) AS mean, stddev_samp(CASE WHEN NOT isnan(juice) THEN juice END) AS stddev, median(CASE WHEN NOT isnan(juice) THEN juice END) AS median
  FROM model_scores GROUP BY model
  UNION ALL SELECT model, 'protein' AS column, count(*) FILTER (WHERE protein IS NULL) AS nulls, count(*) FILTER (WHERE isnan(protein)) AS nans,
    min(CASE WHEN NOT isnan(protein) THEN protein END) AS min, max(CASE WHEN NOT isnan(protein) THEN protein END) AS max, avg(CASE WHEN NOT isnan(protein) THEN protein END) AS mean, stddev_samp(CASE WHEN NOT isnan(protein) THEN protein END) AS stddev, median(CASE WHEN NOT isnan(protein) THEN protein END) AS median
  FROM model_scores GROUP BY model
  UNION ALL SELECT model, 'flavored' AS column, count(*) FILTER (WHERE flavored IS NULL) AS nulls, count(*) FILTER (WHERE isnan(flavored)) AS nans,
    min(CASE WHEN NOT isnan(flavored) THEN flavored END) AS min, max(CASE WHEN NOT isnan(flavored) THEN flavored END) AS max, avg(CASE WHEN NOT isnan(flavored) THEN flavored END) AS mean, stddev_samp(CASE WHEN NOT isnan(flavored) THEN flavored END) AS stddev, median(CASE WHEN NOT isnan(flavored) THEN flavored END) AS median
  FROM model_scores GROUP BY model
  UNION ALL SELECT model, 'tea' AS column, count(*) FILTER (WHERE tea IS NULL) AS nulls, count(*) FILTER (WHERE isnan(tea)) AS nans,
    min(CASE WHEN NOT isnan(tea) THEN tea END) AS min, max(CASE WHEN NOT isnan(tea) THEN tea END) AS max, avg(CASE WHEN NOT isnan(tea) THEN tea END) AS mean, stddev_samp(CASE WHEN NOT isnan(tea) THEN tea END) AS stddev, median(CASE WHEN NOT isnan(tea) THEN tea END) AS median
  FROM model_scores GROUP BY model
  UNION ALL SELECT model, 'carbonated' AS column, count(*) FILTER (WHERE carbonated IS NULL) AS nulls, count(*) FILTER (WHERE isnan(carbonated)) AS nans,
    min(CASE WHEN NOT isnan(carbonated) THEN carbonated END) AS min, max(CASE WHEN NOT isnan(carbonated) THEN carbonated END) AS max, avg(CASE WHEN NOT isnan(carbonated) THEN carbonated END) AS mean, stddev_samp(CASE WHEN NOT isnan(carbonated) THEN carbonated END) AS stddev, median(CASE WHEN NOT isnan(carbonated) THEN carbonated END) AS median
  FROM model_scores GROUP BY model
  UNION ALL SELECT model, 'coffee' AS column, count(*) FILTER (WHERE coffee IS NULL) AS nulls, count(*) FILTER (WHERE isnan(coffee)) AS nans,
    min(CASE WHEN NOT isnan(coffee) THEN coffee END) AS min, max(CASE WHEN NOT isnan(coffee) THEN coffee END) AS max, avg(CASE WHEN NOT isnan(coffee) THEN coffee END) AS mean, stddev_samp(CASE WHEN NOT isnan(coffee) THEN coffee END) AS stddev, median(CASE WHEN NOT isnan(coffee) THEN coffee END) AS median
  FROM model_scores GROUP BY model
  UNION ALL SELECT model, 'water' AS column, count(*) FILTER (WHERE water IS NULL) AS nulls, count(*) FILTER (WHERE isnan(water)) AS nans,
    min(CASE WHEN NOT isnan(water) THEN water END) AS min, max(CASE WHEN NOT isnan(water) THEN water END) AS max, avg(CASE WHEN NOT isnan(water) THEN water END) AS mean, stddev_samp(CASE WHEN NOT isnan(water) THEN water END) AS stddev, median(CASE WHEN NOT isnan(water) THEN water END) AS median
  FROM model_scores GROUP BY model
  UNION ALL SELECT model, 'special' AS column, count(*) FILTER (WHERE special IS NULL) AS nulls, count(*) FILTER (WHERE isnan(special)) AS nans,
    min(CASE WHEN NOT isnan(special) THEN special END) AS min, max(CASE WHEN NOT isnan(special) THEN special END) AS max, avg(CASE WHEN NOT isnan(special) THEN special END) AS mean, stddev_samp(CASE WHEN NOT isnan(special) THEN special END) AS stddev, median(CASE WHEN NOT isnan(special) THEN special END) AS median
  FROM model_scores GROUP BY model
)
SELECT c.model, c.column, p.rows::BIGINT AS rows, p.distinct_ids::BIGINT AS distinct_ids, c.nulls::BIGINT AS nulls, c.nans::BIGINT AS nans,
  c.min, c.max, c.mean, c.stddev, c.median::DOUBLE AS median
FROM c JOIN per_model p ON c.model = p.model
