-- Each store's type beside its latest non-blank prediction.
WITH latest AS (
  SELECT store_id, arg_max(predict_category, labeled_at) AS predicted_type, max(labeled_at) AS predicted_at
  FROM store_categories WHERE predict_category <> '' GROUP BY store_id
)
SELECT id, category1_new AS storetype, predicted_type, predicted_at,
  CASE WHEN category1_new <> '' THEN category1_new <> predicted_type END AS changed
FROM stores LEFT JOIN latest ON store_id = id
