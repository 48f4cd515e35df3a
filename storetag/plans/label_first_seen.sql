-- First and last observation and distinct log rows per store and label.
WITH once AS (SELECT DISTINCT * FROM store_skus),
skus AS (SELECT DISTINCT sku_code, drink_label FROM sku_labels
         WHERE sku_name IS NOT NULL AND drink_label IS NOT NULL AND drink_label <> '')
SELECT o.store_id, s.drink_label, timezone('UTC', min(o.seen_at)) AS first_seen,
       timezone('UTC', max(o.seen_at)) AS last_seen,
       count(*)::BIGINT AS observations
FROM once o JOIN skus s ON o.sku_code = s.sku_code
GROUP BY ALL
