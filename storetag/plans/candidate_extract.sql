-- Multi-source stores with earlier predicted categories and known labels.
WITH known AS (
  SELECT DISTINCT k.store_id, l.drink_label
  FROM store_skus k JOIN sku_labels l ON k.sku_code = l.sku_code AND l.sku_name IS NOT NULL
), cand AS (
  SELECT s.id, s.name, s.appcode, s.category1_new, s.state, s.city, c.predict_category
  FROM stores s LEFT JOIN store_categories c ON s.id = c.store_id
  WHERE s.appcode LIKE '%,%' AND (s.appcode LIKE '%高德%' OR s.appcode LIKE '%腾讯%' OR s.appcode LIKE '%百度%')
)
SELECT cand.*, known.drink_label FROM cand LEFT JOIN known ON cand.id = known.store_id
