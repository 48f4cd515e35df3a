-- The ten stores with the smallest id.
SELECT id, name, appcode, channeltype_new, category1_new, state, city, timezone('UTC', updated_at) AS updated_at
FROM stores ORDER BY id LIMIT 10
