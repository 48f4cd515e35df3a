-- Row counts per stage of the training table.
WITH ext AS (
  SELECT DISTINCT s.id, s.name, s.appcode, s.channeltype_new, s.category1_new, s.state, s.city,
         l.brand_name, l.series_name, l.sku_name, l.sku_code, l.drink_label
  FROM store_skus k
  JOIN sku_labels l ON k.sku_code = l.sku_code AND l.sku_name IS NOT NULL
  JOIN stores s ON k.store_id = s.id
), d5 AS (
  SELECT DISTINCT coalesce(id, '') AS id, coalesce(name, '') AS name, coalesce(appcode, '') AS appcode,
         coalesce(category1_new, '') AS category1_new, coalesce(drink_label, '') AS drink_label
  FROM ext
), d4 AS (SELECT DISTINCT id, name, appcode, category1_new FROM d5)
SELECT 'extract' AS stage, (SELECT count(*) FROM ext)::BIGINT AS rows
UNION ALL SELECT 'distinct', (SELECT count(*) FROM d5)::BIGINT
UNION ALL SELECT 'grouped', (SELECT count(*) FROM d4)::BIGINT
UNION ALL SELECT 'kept', (SELECT count(*) FROM d4 WHERE category1_new <> '')::BIGINT
