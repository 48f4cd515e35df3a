-- Stores that sell each drink category per run and area.
WITH cells AS (
  SELECT p.published_at, s.state, s.city, i AS position, [pred_plant, pred_juice, pred_protein, pred_flavored, pred_tea, pred_carbonated, pred_coffee, pred_water, pred_special][i + 1] AS flag
  FROM (SELECT DISTINCT * FROM published_labels) p JOIN stores s ON p.id = s.id CROSS JOIN range(9) r(i)
), areas AS (
  SELECT published_at, 'all' AS level, NULL AS state, NULL AS city, position, flag FROM cells
  UNION ALL SELECT published_at, 'state', state, NULL, position, flag FROM cells
  UNION ALL SELECT published_at, 'city', state, city, position, flag FROM cells
), counts AS (
  SELECT published_at, level, state, city, position, count(*) FILTER (WHERE flag IN (0, 1)) AS stores, count(*) FILTER (WHERE flag = 1) AS positives
  FROM areas GROUP BY ALL
)
SELECT published_at, level, state, city, position::INT AS position, ['pred_plant', 'pred_juice', 'pred_protein', 'pred_flavored', 'pred_tea', 'pred_carbonated', 'pred_coffee', 'pred_water', 'pred_special'][position + 1] AS label, stores, positives,
  CASE WHEN stores > 0 THEN positives / stores END AS share
FROM counts
