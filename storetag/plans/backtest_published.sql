-- Labels of each publication run against stock recorded before and after it.
WITH evidence AS (
  SELECT DISTINCT k.log_id, k.store_id, k.sku_code, k.seen_at, k.loaded_at, list_position(['植物饮料', '果蔬汁类及其饮料', '蛋白饮料', '风味饮料', '茶（类）饮料', '碳酸饮料', '咖啡（类）饮料', '包装饮用水', '特殊用途饮料'], s.drink_label) - 1 AS position
  FROM store_skus k JOIN sku_labels s ON k.sku_code = s.sku_code
  WHERE s.sku_name IS NOT NULL AND s.drink_label IN ('植物饮料', '果蔬汁类及其饮料', '蛋白饮料', '风味饮料', '茶（类）饮料', '碳酸饮料', '咖啡（类）饮料', '包装饮用水', '特殊用途饮料')
), cells AS (
  SELECT p.published_at, p.id, i AS position, [pred_plant, pred_juice, pred_protein, pred_flavored, pred_tea, pred_carbonated, pred_coffee, pred_water, pred_special][i + 1] AS flag FROM (SELECT DISTINCT * FROM published_labels) p CROSS JOIN range(9) r(i)
), judged AS (
  SELECT c.published_at, c.position, c.id, c.flag, coalesce(bool_or(e.loaded_at <= c.published_at), false) AS known, coalesce(bool_or(e.loaded_at > c.published_at), false) AS later
  FROM cells c LEFT JOIN evidence e ON e.store_id = c.id AND e.position = c.position GROUP BY ALL
), counts AS (
  SELECT published_at, position, count(*) FILTER (WHERE flag = 1 AND NOT known) AS predicted, count(*) FILTER (WHERE flag = 1 AND NOT known AND later) AS predicted_confirmed,
    count(*) FILTER (WHERE flag = 0 AND NOT known) AS others, count(*) FILTER (WHERE flag = 0 AND NOT known AND later) AS others_confirmed
  FROM judged GROUP BY ALL
)
SELECT published_at, position::INT AS position, ['pred_plant', 'pred_juice', 'pred_protein', 'pred_flavored', 'pred_tea', 'pred_carbonated', 'pred_coffee', 'pred_water', 'pred_special'][position + 1] AS label, predicted, predicted_confirmed, others, others_confirmed,
  CASE WHEN predicted > 0 AND others > 0 AND others_confirmed > 0 THEN (predicted_confirmed / predicted) / (others_confirmed / others) END AS lift
FROM counts
