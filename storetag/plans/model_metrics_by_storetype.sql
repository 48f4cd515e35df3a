-- Per-cell accuracy per model and labeled store type.
WITH uniq AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY model, id) AS n FROM model_scores) WHERE n = 1
), lab AS (
  SELECT * FROM (SELECT DISTINCT * FROM labeled_stores)
  WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM labeled_stores) GROUP BY id HAVING count(*) = 1)
), pairs AS (
  SELECT u.model, u.id, u.plant, u.juice, u.protein, u.flavored, u.tea, u.carbonated, u.coffee, u.water, u.special, lab.storetype AS l_storetype, lab.plant_clean, lab.fruit_vegetable_clean, lab.protein_clean, lab.flavored_clean, lab.tea_clean, lab.carbonated_clean, lab.coffee_clean, lab.water_clean, lab.special_uses_clean
  FROM uniq u JOIN lab ON u.id = lab.id
)
SELECT model, l_storetype AS storetype, count(*)::BIGINT AS rows, sum((CASE WHEN (CASE WHEN (plant IS NOT NULL AND NOT isnan(plant)) AND plant > 0.5 THEN 1 ELSE 0 END) = plant_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (juice IS NOT NULL AND NOT isnan(juice)) AND juice > 0.5 THEN 1 ELSE 0 END) = fruit_vegetable_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (protein IS NOT NULL AND NOT isnan(protein)) AND protein > 0.5 THEN 1 ELSE 0 END) = protein_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (flavored IS NOT NULL AND NOT isnan(flavored)) AND flavored > 0.5 THEN 1 ELSE 0 END) = flavored_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (tea IS NOT NULL AND NOT isnan(tea)) AND tea > 0.5 THEN 1 ELSE 0 END) = tea_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (carbonated IS NOT NULL AND NOT isnan(carbonated)) AND carbonated > 0.5 THEN 1 ELSE 0 END) = carbonated_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (coffee IS NOT NULL AND NOT isnan(coffee)) AND coffee > 0.5 THEN 1 ELSE 0 END) = coffee_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (water IS NOT NULL AND NOT isnan(water)) AND water > 0.5 THEN 1 ELSE 0 END) = water_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (special IS NOT NULL AND NOT isnan(special)) AND special > 0.5 THEN 1 ELSE 0 END) = special_uses_clean THEN 1 ELSE 0 END)) / (count(*) * 9) AS accuracy
FROM pairs WHERE plant_clean IN (0, 1) AND fruit_vegetable_clean IN (0, 1) AND protein_clean IN (0, 1) AND flavored_clean IN (0, 1) AND tea_clean IN (0, 1) AND carbonated_clean IN (0, 1) AND coffee_clean IN (0, 1) AND water_clean IN (0, 1) AND special_uses_clean IN (0, 1) GROUP BY model, l_storetype
