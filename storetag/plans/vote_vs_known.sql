-- How many known positives the vote finds, per label.
WITH uniq AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY model, id) AS n FROM model_scores) WHERE n = 1
), vrows AS (SELECT * FROM uniq WHERE model IN ('proto', 'siamese')), vg AS (
  SELECT id, count(*) AS n,
    arg_min({'name': name, 'storetype': storetype}, CASE model WHEN 'proto' THEN 0 WHEN 'siamese' THEN 1 END) AS attrs,
    sum(CASE WHEN (plant IS NOT NULL AND NOT isnan(plant)) THEN plant END) AS s_plant, count(*) FILTER (WHERE (plant IS NOT NULL AND NOT isnan(plant))) AS c_plant,
    sum(CASE WHEN (juice IS NOT NULL AND NOT isnan(juice)) THEN juice END) AS s_juice, count(*) FILTER (WHERE (juice IS NOT NULL AND NOT isnan(juice))) AS c_juice,
    sum(CASE WHEN (protein IS NOT NULL AND NOT isnan(protein)) THEN protein END) AS s_protein, count(*) FILTER (WHERE (protein IS NOT NULL AND NOT isnan(protein))) AS c_protein,
    sum(CASE WHEN (flavored IS NOT NULL AND NOT isnan(flavored)) THEN flavored END) AS s_flavored, count(*) FILTER (WHERE (flavored IS NOT NULL AND NOT isnan(flavored))) AS c_flavored,
    sum(CASE WHEN (tea IS NOT NULL AND NOT isnan(tea)) THEN tea END) AS s_tea, count(*) FILTER (WHERE (tea IS NOT NULL AND NOT isnan(tea))) AS c_tea,
    sum(CASE WHEN (carbonated IS NOT NULL AND NOT isnan(carbonated)) THEN carbonated END) AS s_carbonated, count(*) FILTER (WHERE (carbonated IS NOT NULL AND NOT isnan(carbonated))) AS c_carbonated,
    sum(CASE WHEN (coffee IS NOT NULL AND NOT isnan(coffee)) THEN coffee END) AS s_coffee, count(*) FILTER (WHERE (coffee IS NOT NULL AND NOT isnan(coffee))) AS c_coffee,
    sum(CASE WHEN (water IS NOT NULL AND NOT isnan(water)) THEN water END) AS s_water, count(*) FILTER (WHERE (water IS NOT NULL AND NOT isnan(water))) AS c_water,
    sum(CASE WHEN (special IS NOT NULL AND NOT isnan(special)) THEN special END) AS s_special, count(*) FILTER (WHERE (special IS NOT NULL AND NOT isnan(special))) AS c_special
  FROM vrows GROUP BY id
), vote AS (
  SELECT id, attrs.name AS name, attrs.storetype AS storetype, (CASE WHEN n = 2 AND c_plant = 2 AND s_plant > 1.0 THEN 1 ELSE 0 END)::INT AS pred_plant, (CASE WHEN n = 2 AND c_juice = 2 AND s_juice > 1.0 THEN 1 ELSE 0 END)::INT AS pred_juice, (CASE WHEN n = 2 AND c_protein = 2 AND s_protein > 1.0 THEN 1 ELSE 0 END)::INT AS pred_protein, (CASE WHEN n = 2 AND c_flavored = 2 AND s_flavored > 1.0 THEN 1 ELSE 0 END)::INT AS pred_flavored, (CASE WHEN n = 2 AND c_tea = 2 AND s_tea > 1.0 THEN 1 ELSE 0 END)::INT AS pred_tea, (CASE WHEN n = 2 AND c_carbonated = 2 AND s_carbonated > 1.0 THEN 1 ELSE 0 END)::INT AS pred_carbonated, (CASE WHEN n = 2 AND c_coffee = 2 AND s_coffee > 1.0 THEN 1 ELSE 0 END)::INT AS pred_coffee, (CASE WHEN n = 2 AND c_water = 2 AND s_water > 1.0 THEN 1 ELSE 0 END)::INT AS pred_water, (CASE WHEN n = 2 AND c_special = 2 AND s_special > 1.0 THEN 1 ELSE 0 END)::INT AS pred_special
  FROM vg
), known AS (
  SELECT DISTINCT k.store_id, l.drink_label
  FROM store_skus k JOIN sku_labels l ON k.sku_code = l.sku_code AND l.sku_name IS NOT NULL
), cand AS (
  SELECT s.id FROM stores s LEFT JOIN store_categories c ON s.id = c.store_id
  WHERE s.appcode LIKE '%,%' AND (s.appcode LIKE '%高德%' OR s.appcode LIKE '%腾讯%' OR s.appcode LIKE '%百度%')
), kr AS (
  SELECT coalesce(cand.id, '') AS id, coalesce(known.drink_label, '') AS drink_label FROM cand LEFT JOIN known ON cand.id = known.store_id
), kf AS (
  SELECT id, max(CASE WHEN drink_label = '植物饮料' THEN 1 ELSE 0 END) AS plant_clean, max(CASE WHEN drink_label = '果蔬汁类及其饮料' THEN 1 ELSE 0 END) AS fruit_vegetable_clean, max(CASE WHEN drink_label = '蛋白饮料' THEN 1 ELSE 0 END) AS protein_clean, max(CASE WHEN drink_label = '风味饮料' THEN 1 ELSE 0 END) AS flavored_clean, max(CASE WHEN drink_label = '茶（类）饮料' THEN 1 ELSE 0 END) AS tea_clean, max(CASE WHEN drink_label = '碳酸饮料' THEN 1 ELSE 0 END) AS carbonated_clean, max(CASE WHEN drink_label = '咖啡（类）饮料' THEN 1 ELSE 0 END) AS coffee_clean, max(CASE WHEN drink_label = '包装饮用水' THEN 1 ELSE 0 END) AS water_clean, max(CASE WHEN drink_label = '特殊用途饮料' THEN 1 ELSE 0 END) AS special_uses_clean
  FROM kr GROUP BY id HAVING count(*) FILTER (WHERE drink_label <> '') > 0
), j AS (SELECT v.*, kf.plant_clean, kf.fruit_vegetable_clean, kf.protein_clean, kf.flavored_clean, kf.tea_clean, kf.carbonated_clean, kf.coffee_clean, kf.water_clean, kf.special_uses_clean FROM vote v JOIN kf ON v.id = kf.id)
SELECT 0 AS position, 'pred_plant' AS label, count(*)::BIGINT AS stores, count(*) FILTER (WHERE plant_clean = 1)::BIGINT AS known, count(*) FILTER (WHERE plant_clean = 1 AND pred_plant = 1)::BIGINT AS found, CASE WHEN count(*) FILTER (WHERE plant_clean = 1) > 0 THEN count(*) FILTER (WHERE plant_clean = 1 AND pred_plant = 1) / count(*) FILTER (WHERE plant_clean = 1) END AS recall FROM j
UNION ALL SELECT 1 AS position, 'pred_juice' AS label, count(*)::BIGINT AS stores, count(*) FILTER (WHERE fruit_vegetable_clean = 1)::BIGINT AS known, count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND pred_juice = 1)::BIGINT AS found, CASE WHEN count(*) FILTER (WHERE fruit_vegetable_clean = 1) > 0 THEN count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND pred_juice = 1) / count(*) FILTER (WHERE fruit_vegetable_clean = 1) END AS recall FROM j
UNION ALL SELECT 2 AS position, 'pred_protein' AS label, count(*)::BIGINT AS stores, count(*) FILTER (WHERE protein_clean = 1)::BIGINT AS known, count(*) FILTER (WHERE protein_clean = 1 AND pred_protein = 1)::BIGINT AS found, CASE WHEN count(*) FILTER (WHERE protein_clean = 1) > 0 THEN count(*) FILTER (WHERE protein_clean = 1 AND pred_protein = 1) / count(*) FILTER (WHERE protein_clean = 1) END AS recall FROM j
UNION ALL SELECT 3 AS position, 'pred_flavored' AS label, count(*)::BIGINT AS stores, count(*) FILTER (WHERE flavored_clean = 1)::BIGINT AS known, count(*) FILTER (WHERE flavored_clean = 1 AND pred_flavored = 1)::BIGINT AS found, CASE WHEN count(*) FILTER (WHERE flavored_clean = 1) > 0 THEN count(*) FILTER (WHERE flavored_clean = 1 AND pred_flavored = 1) / count(*) FILTER (WHERE flavored_clean = 1) END AS recall FROM j
UNION ALL SELECT 4 AS position, 'pred_tea' AS label, count(*)::BIGINT AS stores, count(*) FILTER (WHERE tea_clean = 1)::BIGINT AS known, count(*) FILTER (WHERE tea_clean = 1 AND pred_tea = 1)::BIGINT AS found, CASE WHEN count(*) FILTER (WHERE tea_clean = 1) > 0 THEN count(*) FILTER (WHERE tea_clean = 1 AND pred_tea = 1) / count(*) FILTER (WHERE tea_clean = 1) END AS recall FROM j
UNION ALL SELECT 5 AS position, 'pred_carbonated' AS label, count(*)::BIGINT AS stores, count(*) FILTER (WHERE carbonated_clean = 1)::BIGINT AS known, count(*) FILTER (WHERE carbonated_clean = 1 AND pred_carbonated = 1)::BIGINT AS found, CASE WHEN count(*) FILTER (WHERE carbonated_clean = 1) > 0 THEN count(*) FILTER (WHERE carbonated_clean = 1 AND pred_carbonated = 1) / count(*) FILTER (WHERE carbonated_clean = 1) END AS recall FROM j
UNION ALL SELECT 6 AS position, 'pred_coffee' AS label, count(*)::BIGINT AS stores, count(*) FILTER (WHERE coffee_clean = 1)::BIGINT AS known, count(*) FILTER (WHERE coffee_clean = 1 AND pred_coffee = 1)::BIGINT AS found, CASE WHEN count(*) FILTER (WHERE coffee_clean = 1) > 0 THEN count(*) FILTER (WHERE coffee_clean = 1 AND pred_coffee = 1) / count(*) FILTER (WHERE coffee_clean = 1) END AS recall FROM j
UNION ALL SELECT 7 AS position, 'pred_water' AS label, count(*)::BIGINT AS stores, count(*) FILTER (WHERE water_clean = 1)::BIGINT AS known, count(*) FILTER (WHERE water_clean = 1 AND pred_water = 1)::BIGINT AS found, CASE WHEN count(*) FILTER (WHERE water_clean = 1) > 0 THEN count(*) FILTER (WHERE water_clean = 1 AND pred_water = 1) / count(*) FILTER (WHERE water_clean = 1) END AS recall FROM j
UNION ALL SELECT 8 AS position, 'pred_special' AS label, count(*)::BIGINT AS stores, count(*) FILTER (WHERE special_uses_clean = 1)::BIGINT AS known, count(*) FILTER (WHERE special_uses_clean = 1 AND pred_special = 1)::BIGINT AS found, CASE WHEN count(*) FILTER (WHERE special_uses_clean = 1) > 0 THEN count(*) FILTER (WHERE special_uses_clean = 1 AND pred_special = 1) / count(*) FILTER (WHERE special_uses_clean = 1) END AS recall FROM j
