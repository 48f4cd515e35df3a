-- Known labels of each candidate store as nine flags.
WITH known AS (
  SELECT DISTINCT k.store_id, l.drink_label
  FROM store_skus k JOIN sku_labels l ON k.sku_code = l.sku_code AND l.sku_name IS NOT NULL
), cand AS (
  SELECT s.id FROM stores s LEFT JOIN store_categories c ON s.id = c.store_id
  WHERE s.appcode LIKE '%,%' AND (s.appcode LIKE '%高德%' OR s.appcode LIKE '%腾讯%' OR s.appcode LIKE '%百度%')
), rows AS (
  SELECT coalesce(cand.id, '') AS id, coalesce(known.drink_label, '') AS drink_label
  FROM cand LEFT JOIN known ON cand.id = known.store_id
), g AS (
  SELECT id, coalesce(list_sort(list(DISTINCT drink_label) FILTER (WHERE drink_label <> '')), []::VARCHAR[]) AS known
  FROM rows GROUP BY id
)
SELECT id, known, len(known) > 0 AS has_known,
    list_contains(known, '植物饮料')::INT AS plant_clean,
    list_contains(known, '果蔬汁类及其饮料')::INT AS fruit_vegetable_clean,
    list_contains(known, '蛋白饮料')::INT AS protein_clean,
    list_contains(known, '风味饮料')::INT AS flavored_clean,
    list_contains(known, '茶（类）饮料')::INT AS tea_clean,
    list_contains(known, '碳酸饮料')::INT AS carbonated_clean,
    list_contains(known, '咖啡（类）饮料')::INT AS coffee_clean,
    list_contains(known, '包装饮用水')::INT AS water_clean,
    list_contains(known, '特殊用途饮料')::INT AS special_uses_clean
FROM g
