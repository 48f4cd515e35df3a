-- The stores table as it is.
SELECT id, name, appcode, channeltype_new, category1_new, state, city, timezone('UTC', updated_at) AS updated_at
FROM stores
