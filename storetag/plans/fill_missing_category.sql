-- Blank store categories filled from the latest earlier prediction.
WITH latest AS (
  SELECT store_id, predict_category AS predicted FROM (
    SELECT store_id, predict_category,
           row_number() OVER (PARTITION BY store_id ORDER BY labeled_at DESC, predict_category ASC) AS rn
    FROM store_categories WHERE predict_category IS NOT NULL AND predict_category <> ''
  ) WHERE rn = 1
)
SELECT s.id, s.category1_new,
       CASE WHEN s.category1_new IS NULL OR s.category1_new = '' THEN l.predicted ELSE s.category1_new END AS storetype,
       (s.category1_new IS NULL OR s.category1_new = '') AND l.predicted IS NOT NULL AS filled
FROM stores s LEFT JOIN latest l ON s.id = l.store_id
