-- Positive rate of hand labels per model, label and score decile.
WITH uniq AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY model, id) AS n FROM model_scores) WHERE n = 1
), lab AS (
  SELECT * FROM (SELECT DISTINCT * FROM labeled_stores)
  WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM labeled_stores) GROUP BY id HAVING count(*) = 1)
), pairs AS (
  SELECT u.model, u.id, u.plant, u.juice, u.protein, u.flavored, u.tea, u.carbonated, u.coffee, u.water, u.special, lab.storetype AS l_storetype, lab.plant_clean, lab.fruit_vegetable_clean, lab.protein_clean, lab.flavored_clean, lab.tea_clean, lab.carbonated_clean, lab.coffee_clean, lab.water_clean, lab.special_uses_clean
  FROM uniq u JOIN lab ON u.id = lab.id
), cells AS (
  SELECT model, 'plant_clean' AS label, plant AS score, plant_clean AS flag FROM pairs
  UNION ALL SELECT model, 'fruit_vegetable_clean' AS label, juice AS score, fruit_vegetable_clean AS flag FROM pairs
  UNION ALL SELECT model, 'protein_clean' AS label, protein AS score, protein_clean AS flag FROM pairs
  UNION ALL SELECT model, 'flavored_clean' AS label, flavored AS score, flavored_clean AS flag FROM pairs
  UNION ALL SELECT model, 'tea_clean' AS label, tea AS score, tea_clean AS flag FROM pairs
  UNION ALL SELECT model, 'carbonated_clean' AS label, carbonated AS score, carbonated_clean AS flag FROM pairs
  UNION ALL SELECT model, 'coffee_clean' AS label, coffee AS score, coffee_clean AS flag FROM pairs
  UNION ALL SELECT model, 'water_clean' AS label, water AS score, water_clean AS flag FROM pairs
  UNION ALL SELECT model, 'special_uses_clean' AS label, special AS score, special_uses_clean AS flag FROM pairs
), ok AS (
  SELECT model, label, score, flag, least(floor(score * 10), 9)::INT AS bin FROM cells
  WHERE flag IN (0, 1) AND score IS NOT NULL AND NOT isnan(score) AND score >= 0 AND score <= 1
)
SELECT model, label, bin, count(*)::BIGINT AS cells, avg(score) AS mean_score, avg(flag::DOUBLE) AS positive_rate
FROM ok GROUP BY model, label, bin
