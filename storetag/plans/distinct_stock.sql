-- Each stock log row once.
SELECT DISTINCT log_id, store_id, sku_code, timezone('UTC', seen_at) AS seen_at, timezone('UTC', loaded_at) AS loaded_at,
       source
FROM store_skus
