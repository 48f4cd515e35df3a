-- Positive stores per label of the training table.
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
SELECT 0 AS position, '植物饮料' AS label, 'plant_clean' AS flag, coalesce(sum(plant_clean), 0)::BIGINT AS positives FROM tt
UNION ALL SELECT 1 AS position, '果蔬汁类及其饮料' AS label, 'fruit_vegetable_clean' AS flag, coalesce(sum(fruit_vegetable_clean), 0)::BIGINT AS positives FROM tt
UNION ALL SELECT 2 AS position, '蛋白饮料' AS label, 'protein_clean' AS flag, coalesce(sum(protein_clean), 0)::BIGINT AS positives FROM tt
UNION ALL SELECT 3 AS position, '风味饮料' AS label, 'flavored_clean' AS flag, coalesce(sum(flavored_clean), 0)::BIGINT AS positives FROM tt
UNION ALL SELECT 4 AS position, '茶（类）饮料' AS label, 'tea_clean' AS flag, coalesce(sum(tea_clean), 0)::BIGINT AS positives FROM tt
UNION ALL SELECT 5 AS position, '碳酸饮料' AS label, 'carbonated_clean' AS flag, coalesce(sum(carbonated_clean), 0)::BIGINT AS positives FROM tt
UNION ALL SELECT 6 AS position, '咖啡（类）饮料' AS label, 'coffee_clean' AS flag, coalesce(sum(coffee_clean), 0)::BIGINT AS positives FROM tt
UNION ALL SELECT 7 AS position, '包装饮用水' AS label, 'water_clean' AS flag, coalesce(sum(water_clean), 0)::BIGINT AS positives FROM tt
UNION ALL SELECT 8 AS position, '特殊用途饮料' AS label, 'special_uses_clean' AS flag, coalesce(sum(special_uses_clean), 0)::BIGINT AS positives FROM tt
