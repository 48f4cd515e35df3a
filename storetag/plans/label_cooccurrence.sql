-- Stores carrying each pair of labels.
WITH ext AS (
  SELECT DISTINCT s.id, s.name, s.appcode, s.category1_new, l.drink_label
  FROM store_skus k
  JOIN sku_labels l ON k.sku_code = l.sku_code AND l.sku_name IS NOT NULL
  JOIN stores s ON k.store_id = s.id
), g AS (
  SELECT coalesce(id, '') AS id, coalesce(name, '') AS name, coalesce(appcode, '') AS appcode,
         coalesce(category1_new, '') AS storetype,
         coalesce(list_sort(list(DISTINCT drink_label) FILTER (WHERE drink_label IS NOT NULL AND drink_label <> '')), []::VARCHAR[]) AS drink_label
  FROM ext WHERE coalesce(category1_new, '') <> ''
  GROUP BY ALL
), tt AS (
  SELECT *, list_contains(drink_label, '植物饮料')::INT AS plant_clean, list_contains(drink_label, '果蔬汁类及其饮料')::INT AS fruit_vegetable_clean, list_contains(drink_label, '蛋白饮料')::INT AS protein_clean, list_contains(drink_label, '风味饮料')::INT AS flavored_clean, list_contains(drink_label, '茶（类）饮料')::INT AS tea_clean, list_contains(drink_label, '碳酸饮料')::INT AS carbonated_clean, list_contains(drink_label, '咖啡（类）饮料')::INT AS coffee_clean, list_contains(drink_label, '包装饮用水')::INT AS water_clean, list_contains(drink_label, '特殊用途饮料')::INT AS special_uses_clean
  FROM g
)
SELECT 'plant_clean' AS label_a, 'plant_clean' AS label_b, count(*) FILTER (WHERE plant_clean = 1 AND plant_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE plant_clean = 1 AND plant_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'plant_clean' AS label_a, 'fruit_vegetable_clean' AS label_b, count(*) FILTER (WHERE plant_clean = 1 AND fruit_vegetable_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE plant_clean = 1 AND fruit_vegetable_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'plant_clean' AS label_a, 'protein_clean' AS label_b, count(*) FILTER (WHERE plant_clean = 1 AND protein_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE plant_clean = 1 AND protein_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'plant_clean' AS label_a, 'flavored_clean' AS label_b, count(*) FILTER (WHERE plant_clean = 1 AND flavored_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE plant_clean = 1 AND flavored_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'plant_clean' AS label_a, 'tea_clean' AS label_b, count(*) FILTER (WHERE plant_clean = 1 AND tea_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE plant_clean = 1 AND tea_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'plant_clean' AS label_a, 'carbonated_clean' AS label_b, count(*) FILTER (WHERE plant_clean = 1 AND carbonated_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE plant_clean = 1 AND carbonated_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'plant_clean' AS label_a, 'coffee_clean' AS label_b, count(*) FILTER (WHERE plant_clean = 1 AND coffee_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE plant_clean = 1 AND coffee_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'plant_clean' AS label_a, 'water_clean' AS label_b, count(*) FILTER (WHERE plant_clean = 1 AND water_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE plant_clean = 1 AND water_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'plant_clean' AS label_a, 'special_uses_clean' AS label_b, count(*) FILTER (WHERE plant_clean = 1 AND special_uses_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE plant_clean = 1 AND special_uses_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'fruit_vegetable_clean' AS label_a, 'fruit_vegetable_clean' AS label_b, count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND fruit_vegetable_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND fruit_vegetable_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'fruit_vegetable_clean' AS label_a, 'protein_clean' AS label_b, count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND protein_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND protein_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'fruit_vegetable_clean' AS label_a, 'flavored_clean' AS label_b, count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND flavored_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND flavored_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'fruit_vegetable_clean' AS label_a, 'tea_clean' AS label_b, count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND tea_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND tea_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'fruit_vegetable_clean' AS label_a, 'carbonated_clean' AS label_b, count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND carbonated_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND carbonated_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'fruit_vegetable_clean' AS label_a, 'coffee_clean' AS label_b, count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND coffee_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND coffee_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'fruit_vegetable_clean' AS label_a, 'water_clean' AS label_b, count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND water_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND water_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'fruit_vegetable_clean' AS label_a, 'special_uses_clean' AS label_b, count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND special_uses_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fruit_vegetable_clean = 1 AND special_uses_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'protein_clean' AS label_a, 'protein_clean' AS label_b, count(*) FILTER (WHERE protein_clean = 1 AND protein_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE protein_clean = 1 AND protein_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'protein_clean' AS label_a, 'flavored_clean' AS label_b, count(*) FILTER (WHERE protein_clean = 1 AND flavored_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE protein_clean = 1 AND flavored_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'protein_clean' AS label_a, 'tea_clean' AS label_b, count(*) FILTER (WHERE protein_clean = 1 AND tea_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE protein_clean = 1 AND tea_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'protein_clean' AS label_a, 'carbonated_clean' AS label_b, count(*) FILTER (WHERE protein_clean = 1 AND carbonated_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE protein_clean = 1 AND carbonated_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'protein_clean' AS label_a, 'coffee_clean' AS label_b, count(*) FILTER (WHERE protein_clean = 1 AND coffee_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE protein_clean = 1 AND coffee_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'protein_clean' AS label_a, 'water_clean' AS label_b, count(*) FILTER (WHERE protein_clean = 1 AND water_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE protein_clean = 1 AND water_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'protein_clean' AS label_a, 'special_uses_clean' AS label_b, count(*) FILTER (WHERE protein_clean = 1 AND special_uses_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE protein_clean = 1 AND special_uses_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'flavored_clean' AS label_a, 'flavored_clean' AS label_b, count(*) FILTER (WHERE flavored_clean = 1 AND flavored_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flavored_clean = 1 AND flavored_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'flavored_clean' AS label_a, 'tea_clean' AS label_b, count(*) FILTER (WHERE flavored_clean = 1 AND tea_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flavored_clean = 1 AND tea_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'flavored_clean' AS label_a, 'carbonated_clean' AS label_b, count(*) FILTER (WHERE flavored_clean = 1 AND carbonated_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flavored_clean = 1 AND carbonated_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'flavored_clean' AS label_a, 'coffee_clean' AS label_b, count(*) FILTER (WHERE flavored_clean = 1 AND coffee_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flavored_clean = 1 AND coffee_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'flavored_clean' AS label_a, 'water_clean' AS label_b, count(*) FILTER (WHERE flavored_clean = 1 AND water_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flavored_clean = 1 AND water_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'flavored_clean' AS label_a, 'special_uses_clean' AS label_b, count(*) FILTER (WHERE flavored_clean = 1 AND special_uses_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flavored_clean = 1 AND special_uses_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'tea_clean' AS label_a, 'tea_clean' AS label_b, count(*) FILTER (WHERE tea_clean = 1 AND tea_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE tea_clean = 1 AND tea_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'tea_clean' AS label_a, 'carbonated_clean' AS label_b, count(*) FILTER (WHERE tea_clean = 1 AND carbonated_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE tea_clean = 1 AND carbonated_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'tea_clean' AS label_a, 'coffee_clean' AS label_b, count(*) FILTER (WHERE tea_clean = 1 AND coffee_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE tea_clean = 1 AND coffee_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'tea_clean' AS label_a, 'water_clean' AS label_b, count(*) FILTER (WHERE tea_clean = 1 AND water_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE tea_clean = 1 AND water_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'tea_clean' AS label_a, 'special_uses_clean' AS label_b, count(*) FILTER (WHERE tea_clean = 1 AND special_uses_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE tea_clean = 1 AND special_uses_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'carbonated_clean' AS label_a, 'carbonated_clean' AS label_b, count(*) FILTER (WHERE carbonated_clean = 1 AND carbonated_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE carbonated_clean = 1 AND carbonated_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'carbonated_clean' AS label_a, 'coffee_clean' AS label_b, count(*) FILTER (WHERE carbonated_clean = 1 AND coffee_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE carbonated_clean = 1 AND coffee_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'carbonated_clean' AS label_a, 'water_clean' AS label_b, count(*) FILTER (WHERE carbonated_clean = 1 AND water_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE carbonated_clean = 1 AND water_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'carbonated_clean' AS label_a, 'special_uses_clean' AS label_b, count(*) FILTER (WHERE carbonated_clean = 1 AND special_uses_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE carbonated_clean = 1 AND special_uses_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'coffee_clean' AS label_a, 'coffee_clean' AS label_b, count(*) FILTER (WHERE coffee_clean = 1 AND coffee_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE coffee_clean = 1 AND coffee_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'coffee_clean' AS label_a, 'water_clean' AS label_b, count(*) FILTER (WHERE coffee_clean = 1 AND water_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE coffee_clean = 1 AND water_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'coffee_clean' AS label_a, 'special_uses_clean' AS label_b, count(*) FILTER (WHERE coffee_clean = 1 AND special_uses_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE coffee_clean = 1 AND special_uses_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'water_clean' AS label_a, 'water_clean' AS label_b, count(*) FILTER (WHERE water_clean = 1 AND water_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE water_clean = 1 AND water_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'water_clean' AS label_a, 'special_uses_clean' AS label_b, count(*) FILTER (WHERE water_clean = 1 AND special_uses_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE water_clean = 1 AND special_uses_clean = 1) / count(*) END AS share FROM tt
UNION ALL SELECT 'special_uses_clean' AS label_a, 'special_uses_clean' AS label_b, count(*) FILTER (WHERE special_uses_clean = 1 AND special_uses_clean = 1)::BIGINT AS stores, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE special_uses_clean = 1 AND special_uses_clean = 1) / count(*) END AS share FROM tt
