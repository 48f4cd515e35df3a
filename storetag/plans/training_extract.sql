-- Distinct store x labeled-SKU rows.
SELECT DISTINCT s.id, s.name, s.appcode, s.channeltype_new, s.category1_new, s.state, s.city,
       l.brand_name, l.series_name, l.sku_name, l.sku_code, l.drink_label
FROM store_skus k
JOIN sku_labels l ON k.sku_code = l.sku_code AND l.sku_name IS NOT NULL
JOIN stores s ON k.store_id = s.id
