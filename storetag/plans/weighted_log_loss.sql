-- Mean binary cross-entropy per model.
WITH uniq AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY model, id) AS n FROM model_scores) WHERE n = 1
), lab AS (
  SELECT * FROM (SELECT DISTINCT * FROM labeled_stores)
  WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM labeled_stores) GROUP BY id HAVING count(*) = 1)
), pairs AS (
  SELECT u.model, u.id, u.plant, u.juice, u.protein, u.flavored, u.tea, u.carbonated, u.coffee, u.water, u.special, lab.storetype AS l_storetype, lab.plant_clean, lab.fruit_vegetable_clean, lab.protein_clean, lab.flavored_clean, lab.tea_clean, lab.carbonated_clean, lab.coffee_clean, lab.water_clean, lab.special_uses_clean
  FROM uniq u JOIN lab ON u.id = lab.id
), cells AS (
  SELECT model, (CASE WHEN plant_clean = 1 THEN (CASE WHEN plant = 0 THEN 'inf'::DOUBLE ELSE -ln(plant) END) ELSE (CASE WHEN plant = 1 THEN 'inf'::DOUBLE ELSE -ln(1 - plant) END) END) AS l FROM pairs WHERE plant_clean IN (0, 1) AND (plant IS NOT NULL AND NOT isnan(plant)) AND plant >= 0 AND plant <= 1
  UNION ALL SELECT model, (CASE WHEN fruit_vegetable_clean = 1 THEN (CASE WHEN juice = 0 THEN 'inf'::DOUBLE ELSE -ln(juice) END) ELSE (CASE WHEN juice = 1 THEN 'inf'::DOUBLE ELSE -ln(1 - juice) END) END) AS l FROM pairs WHERE fruit_vegetable_clean IN (0, 1) AND (juice IS NOT NULL AND NOT isnan(juice)) AND juice >= 0 AND juice <= 1
  UNION ALL SELECT model, (CASE WHEN protein_clean = 1 THEN (CASE WHEN protein = 0 THEN 'inf'::DOUBLE ELSE -ln(protein) END) ELSE (CASE WHEN protein = 1 THEN 'inf'::DOUBLE ELSE -ln(1 - protein) END) END) AS l FROM pairs WHERE protein_clean IN (0, 1) AND (protein IS NOT NULL AND NOT isnan(protein)) AND protein >= 0 AND protein <= 1
  UNION ALL SELECT model, (CASE WHEN flavored_clean = 1 THEN (CASE WHEN flavored = 0 THEN 'inf'::DOUBLE ELSE -ln(flavored) END) ELSE (CASE WHEN flavored = 1 THEN 'inf'::DOUBLE ELSE -ln(1 - flavored) END) END) AS l FROM pairs WHERE flavored_clean IN (0, 1) AND (flavored IS NOT NULL AND NOT isnan(flavored)) AND flavored >= 0 AND flavored <= 1
  UNION ALL SELECT model, (CASE WHEN tea_clean = 1 THEN (CASE WHEN tea = 0 THEN 'inf'::DOUBLE ELSE -ln(tea) END) ELSE (CASE WHEN tea = 1 THEN 'inf'::DOUBLE ELSE -ln(1 - tea) END) END) AS l FROM pairs WHERE tea_clean IN (0, 1) AND (tea IS NOT NULL AND NOT isnan(tea)) AND tea >= 0 AND tea <= 1
  UNION ALL SELECT model, (CASE WHEN carbonated_clean = 1 THEN (CASE WHEN carbonated = 0 THEN 'inf'::DOUBLE ELSE -ln(carbonated) END) ELSE (CASE WHEN carbonated = 1 THEN 'inf'::DOUBLE ELSE -ln(1 - carbonated) END) END) AS l FROM pairs WHERE carbonated_clean IN (0, 1) AND (carbonated IS NOT NULL AND NOT isnan(carbonated)) AND carbonated >= 0 AND carbonated <= 1
  UNION ALL SELECT model, (CASE WHEN coffee_clean = 1 THEN (CASE WHEN coffee = 0 THEN 'inf'::DOUBLE ELSE -ln(coffee) END) ELSE (CASE WHEN coffee = 1 THEN 'inf'::DOUBLE ELSE -ln(1 - coffee) END) END) AS l FROM pairs WHERE coffee_clean IN (0, 1) AND (coffee IS NOT NULL AND NOT isnan(coffee)) AND coffee >= 0 AND coffee <= 1
  UNION ALL SELECT model, (CASE WHEN water_clean = 1 THEN (CASE WHEN water = 0 THEN 'inf'::DOUBLE ELSE -ln(water) END) ELSE (CASE WHEN water = 1 THEN 'inf'::DOUBLE ELSE -ln(1 - water) END) END) AS l FROM pairs WHERE water_clean IN (0, 1) AND (water IS NOT NULL AND NOT isnan(water)) AND water >= 0 AND water <= 1
  UNION ALL SELECT model, (CASE WHEN special_uses_clean = 1 THEN (CASE WHEN special = 0 THEN 'inf'::DOUBLE ELSE -ln(special) END) ELSE (CASE WHEN special = 1 THEN 'inf'::DOUBLE ELSE -ln(1 - special) END) END) AS l FROM pairs WHERE special_uses_clean IN (0, 1) AND (special IS NOT NULL AND NOT isnan(special)) AND special >= 0 AND special <= 1
)
SELECT model, count(*)::BIGINT AS cells, avg(l) AS loss FROM cells GROUP BY model
