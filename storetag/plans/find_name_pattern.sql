-- Milk-tea shops whose name mentions tea or coffee.
SELECT id, name, category1_new FROM stores
WHERE category1_new = '奶茶店' AND name IS NOT NULL AND regexp_matches(name, '茶|咖啡')
