-- Confusion counts and derived metrics per model and label.
WITH uniq AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY model, id) AS n FROM model_scores) WHERE n = 1
), lab AS (
  SELECT * FROM (SELECT DISTINCT * FROM labeled_stores)
  WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM labeled_stores) GROUP BY id HAVING count(*) = 1)
), pairs AS (
  SELECT u.model, u.id, u.plant, u.juice, u.protein, u.flavored, u.tea, u.carbonated, u.coffee, u.water, u.special, lab.storetype AS l_storetype, lab.plant_clean, lab.fruit_vegetable_clean, lab.protein_clean, lab.flavored_clean, lab.tea_clean, lab.carbonated_clean, lab.coffee_clean, lab.water_clean, lab.special_uses_clean
  FROM uniq u JOIN lab ON u.id = lab.id
), c AS (
  SELECT model, 'plant_clean' AS label,
    count(*) FILTER (WHERE plant_clean IN (0, 1) AND (CASE WHEN (plant IS NOT NULL AND NOT isnan(plant)) AND plant > 0.5 THEN 1 ELSE 0 END) = 1 AND plant_clean = 1) AS tp, count(*) FILTER (WHERE plant_clean IN (0, 1) AND (CASE WHEN (plant IS NOT NULL AND NOT isnan(plant)) AND plant > 0.5 THEN 1 ELSE 0 END) = 0 AND plant_clean = 0) AS tn,
    count(*) FILTER (WHERE plant_clean IN (0, 1) AND (CASE WHEN (plant IS NOT NULL AND NOT isnan(plant)) AND plant > 0.5 THEN 1 ELSE 0 END) = 1 AND plant_clean = 0) AS fp, count(*) FILTER (WHERE plant_clean IN (0, 1) AND (CASE WHEN (plant IS NOT NULL AND NOT isnan(plant)) AND plant > 0.5 THEN 1 ELSE 0 END) = 0 AND plant_clean = 1) AS fn
  FROM pairs GROUP BY model
  UNION ALL SELECT model, 'fruit_vegetable_clean' AS label,
    count(*) FILTER (WHERE fruit_vegetable_clean IN (0, 1) AND (CASE WHEN (juice IS NOT NULL AND NOT isnan(juice)) AND juice > 0.5 THEN 1 ELSE 0 END) = 1 AND fruit_vegetable_clean = 1) AS tp, count(*) FILTER (WHERE fruit_vegetable_clean IN (0, 1) AND (CASE WHEN (juice IS NOT NULL AND NOT isnan(juice)) AND juice > 0.5 THEN 1 ELSE 0 END) = 0 AND fruit_vegetable_clean = 0) AS tn,
    count(*) FILTER (WHERE fruit_vegetable_clean IN (0, 1) AND (CASE WHEN (juice IS NOT NULL AND NOT isnan(juice)) AND juice > 0.5 THEN 1 ELSE 0 END) = 1 AND fruit_vegetable_clean = 0) AS fp, count(*) FILTER (WHERE fruit_vegetable_clean IN (0, 1) AND (CASE WHEN (juice IS NOT NULL AND NOT isnan(juice)) AND juice > 0.5 THEN 1 ELSE 0 END) = 0 AND fruit_vegetable_clean = 1) AS fn
  FROM pairs GROUP BY model
  UNION ALL SELECT model, 'protein_clean' AS label,
    count(*) FILTER (WHERE protein_clean IN (0, 1) AND (CASE WHEN (protein IS NOT NULL AND NOT isnan(protein)) AND protein > 0.5 THEN 1 ELSE 0 END) = 1 AND protein_clean = 1) AS tp, count(*) FILTER (WHERE protein_clean IN (0, 1) AND (CASE WHEN (protein IS NOT NULL AND NOT isnan(protein)) AND protein > 0.5 THEN 1 ELSE 0 END) = 0 AND protein_clean = 0) AS tn,
    count(*) FILTER (WHERE protein_clean IN (0, 1) AND (CASE WHEN (protein IS NOT NULL AND NOT isnan(protein)) AND protein > 0.5 THEN 1 ELSE 0 END) = 1 AND protein_clean = 0) AS fp, count(*) FILTER (WHERE protein_clean IN (0, 1) AND (CASE WHEN (protein IS NOT NULL AND NOT isnan(protein)) AND protein > 0.5 THEN 1 ELSE 0 END) = 0 AND protein_clean = 1) AS fn
  FROM pairs GROUP BY model
  UNION ALL SELECT model, 'flavored_clean' AS label,
    count(*) FILTER (WHERE flavored_clean IN (0, 1) AND (CASE WHEN (flavored IS NOT NULL AND NOT isnan(flavored)) AND flavored > 0.5 THEN 1 ELSE 0 END) = 1 AND flavored_clean = 1) AS tp, count(*) FILTER (WHERE flavored_clean IN (0, 1) AND (CASE WHEN (flavored IS NOT NULL AND NOT isnan(flavored)) AND flavored > 0.5 THEN 1 ELSE 0 END) = 0 AND flavored_clean = 0) AS tn,
    count(*) FILTER (WHERE flavored_clean IN (0, 1) AND (CASE WHEN (flavored IS NOT NULL AND NOT isnan(flavored)) AND flavored > 0.5 THEN 1 ELSE 0 END) = 1 AND flavored_clean = 0) AS fp, count(*) FILTER (WHERE flavored_clean IN (0, 1) AND (CASE WHEN (flavored IS NOT NULL AND NOT isnan(flavored)) AND flavored > 0.5 THEN 1 ELSE 0 END) = 0 AND flavored_clean = 1) AS fn
  FROM pairs GROUP BY model
  UNION ALL SELECT model, 'tea_clean' AS label,
    count(*) FILTER (WHERE tea_clean IN (0, 1) AND (CASE WHEN (tea IS NOT NULL AND NOT isnan(tea)) AND tea > 0.5 THEN 1 ELSE 0 END) = 1 AND tea_clean = 1) AS tp, count(*) FILTER (WHERE tea_clean IN (0, 1) AND (CASE WHEN (tea IS NOT NULL AND NOT isnan(tea)) AND tea > 0.5 THEN 1 ELSE 0 END) = 0 AND tea_clean = 0) AS tn,
    count(*) FILTER (WHERE tea_clean IN (0, 1) AND (CASE WHEN (tea IS NOT NULL AND NOT isnan(tea)) AND tea > 0.5 THEN 1 ELSE 0 END) = 1 AND tea_clean = 0) AS fp, count(*) FILTER (WHERE tea_clean IN (0, 1) AND (CASE WHEN (tea IS NOT NULL AND NOT isnan(tea)) AND tea > 0.5 THEN 1 ELSE 0 END) = 0 AND tea_clean = 1) AS fn
  FROM pairs GROUP BY model
  UNION ALL SELECT model, 'carbonated_clean' AS label,
    count(*) FILTER (WHERE carbonated_clean IN (0, 1) AND (CASE WHEN (carbonated IS NOT NULL AND NOT isnan(carbonated)) AND carbonated > 0.5 THEN 1 ELSE 0 END) = 1 AND carbonated_clean = 1) AS tp, count(*) FILTER (WHERE carbonated_clean IN (0, 1) AND (CASE WHEN (carbonated IS NOT NULL AND NOT isnan(carbonated)) AND carbonated > 0.5 THEN 1 ELSE 0 END) = 0 AND carbonated_clean = 0) AS tn,
    count(*) FILTER (WHERE carbonated_clean IN (0, 1) AND (CASE WHEN (carbonated IS NOT NULL AND NOT isnan(carbonated)) AND carbonated > 0.5 THEN 1 ELSE 0 END) = 1 AND carbonated_clean = 0) AS fp, count(*) FILTER (WHERE carbonated_clean IN (0, 1) AND (CASE WHEN (carbonated IS NOT NULL AND NOT isnan(carbonated)) AND carbonated > 0.5 THEN 1 ELSE 0 END) = 0 AND carbonated_clean = 1) AS fn
  FROM pairs GROUP BY model
  UNION ALL SELECT model, 'coffee_clean' AS label,
    count(*) FILTER (WHERE coffee_clean IN (0, 1) AND (CASE WHEN (coffee IS NOT NULL AND NOT isnan(coffee)) AND coffee > 0.5 THEN 1 ELSE 0 END) = 1 AND coffee_clean = 1) AS tp, count(*) FILTER (WHERE coffee_clean IN (0, 1) AND (CASE WHEN (coffee IS NOT NULL AND NOT isnan(coffee)) AND coffee > 0.5 THEN 1 ELSE 0 END) = 0 AND coffee_clean = 0) AS tn,
    count(*) FILTER (WHERE coffee_clean IN (0, 1) AND (CASE WHEN (coffee IS NOT NULL AND NOT isnan(coffee)) AND coffee > 0.5 THEN 1 ELSE 0 END) = 1 AND coffee_clean = 0) AS fp, count(*) FILTER (WHERE coffee_clean IN (0, 1) AND (CASE WHEN (coffee IS NOT NULL AND NOT isnan(coffee)) AND coffee > 0.5 THEN 1 ELSE 0 END) = 0 AND coffee_clean = 1) AS fn
  FROM pairs GROUP BY model
  UNION ALL SELECT model, 'water_clean' AS label,
    count(*) FILTER (WHERE water_clean IN (0, 1) AND (CASE WHEN (water IS NOT NULL AND NOT isnan(water)) AND water > 0.5 THEN 1 ELSE 0 END) = 1 AND water_clean = 1) AS tp, count(*) FILTER (WHERE water_clean IN (0, 1) AND (CASE WHEN (water IS NOT NULL AND NOT isnan(water)) AND water > 0.5 THEN 1 ELSE 0 END) = 0 AND water_clean = 0) AS tn,
    count(*) FILTER (WHERE water_clean IN (0, 1) AND (CASE WHEN (water IS NOT NULL AND NOT isnan(water)) AND water > 0.5 THEN 1 ELSE 0 END) = 1 AND water_clean = 0) AS fp, count(*) FILTER (WHERE water_clean IN (0, 1) AND (CASE WHEN (water IS NOT NULL AND NOT isnan(water)) AND water > 0.5 THEN 1 ELSE 0 END) = 0 AND water_clean = 1) AS fn
  FROM pairs GROUP BY model
  UNION ALL SELECT model, 'special_uses_clean' AS label,
    count(*) FILTER (WHERE special_uses_clean IN (0, 1) AND (CASE WHEN (special IS NOT NULL AND NOT isnan(special)) AND special > 0.5 THEN 1 ELSE 0 END) = 1 AND special_uses_clean = 1) AS tp, count(*) FILTER (WHERE special_uses_clean IN (0, 1) AND (CASE WHEN (special IS NOT NULL AND NOT isnan(special)) AND special > 0.5 THEN 1 ELSE 0 END) = 0 AND special_uses_clean = 0) AS tn,
    count(*) FILTER (WHERE special_uses_clean IN (0, 1) AND (CASE WHEN (special IS NOT NULL AND NOT isnan(special)) AND special > 0.5 THEN 1 ELSE 0 END) = 1 AND special_uses_clean = 0) AS fp, count(*) FILTER (WHERE special_uses_clean IN (0, 1) AND (CASE WHEN (special IS NOT NULL AND NOT isnan(special)) AND special > 0.5 THEN 1 ELSE 0 END) = 0 AND special_uses_clean = 1) AS fn
  FROM pairs GROUP BY model
), m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c
)
SELECT model, label, tp::BIGINT AS tp, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn,
  CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) END AS accuracy, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM m
