-- Stock rows whose store or SKU is unknown, one per log_id.
SELECT DISTINCT k.log_id, k.store_id, k.sku_code, timezone('UTC', k.seen_at) AS seen_at,
       timezone('UTC', k.loaded_at) AS loaded_at,
       k.store_id NOT IN (SELECT id FROM stores) AS unknown_store,
       k.sku_code NOT IN (SELECT sku_code FROM sku_labels WHERE sku_code IS NOT NULL) AS unknown_sku
FROM store_skus k
WHERE k.store_id NOT IN (SELECT id FROM stores)
   OR k.sku_code NOT IN (SELECT sku_code FROM sku_labels WHERE sku_code IS NOT NULL)
