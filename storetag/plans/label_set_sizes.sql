-- How many vocabulary labels stores carry.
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
), n AS (SELECT (plant_clean + fruit_vegetable_clean + protein_clean + flavored_clean + tea_clean + carbonated_clean + coffee_clean + water_clean + special_uses_clean)::INT AS n_labels FROM tt)
SELECT n_labels, count(*)::BIGINT AS stores, count(*) / (SELECT count(*) FROM n) AS share FROM n GROUP BY n_labels
