-- Hand labels of 0 that observed stock contradicts, with the evidence.
WITH evidence AS (
  SELECT DISTINCT k.log_id, k.store_id, k.sku_code, k.seen_at, k.loaded_at, list_position(['植物饮料', '果蔬汁类及其饮料', '蛋白饮料', '风味饮料', '茶（类）饮料', '碳酸饮料', '咖啡（类）饮料', '包装饮用水', '特殊用途饮料'], s.drink_label) - 1 AS position
  FROM store_skus k JOIN sku_labels s ON k.sku_code = s.sku_code
  WHERE s.sku_name IS NOT NULL AND s.drink_label IN ('植物饮料', '果蔬汁类及其饮料', '蛋白饮料', '风味饮料', '茶（类）饮料', '碳酸饮料', '咖啡（类）饮料', '包装饮用水', '特殊用途饮料')
), lab AS (
  SELECT * FROM (SELECT DISTINCT * FROM labeled_stores) QUALIFY count(*) OVER (PARTITION BY id) = 1
), zeros AS (
  SELECT id, i AS position, ['plant_clean', 'fruit_vegetable_clean', 'protein_clean', 'flavored_clean', 'tea_clean', 'carbonated_clean', 'coffee_clean', 'water_clean', 'special_uses_clean'][i + 1] AS label FROM lab CROSS JOIN range(9) r(i)
  WHERE [plant_clean, fruit_vegetable_clean, protein_clean, flavored_clean, tea_clean, carbonated_clean, coffee_clean, water_clean, special_uses_clean][i + 1] = 0
)
SELECT z.id, z.position::INT AS position, z.label, count(DISTINCT e.sku_code) AS products, count(DISTINCT e.log_id) AS observations, max(e.seen_at) AS last_seen
FROM zeros z JOIN evidence e ON e.store_id = z.id AND e.position = z.position GROUP BY ALL
