-- Hand-labeled rows that would corrupt training.
WITH g AS (
  SELECT id, count(*) AS n, count(DISTINCT (name, storetype, plant_clean, fruit_vegetable_clean, protein_clean, flavored_clean, tea_clean, carbonated_clean, coffee_clean, water_clean, special_uses_clean)) AS d,
    bool_or(name IS NULL OR name = '' OR storetype IS NULL OR storetype = '') AS blank_text,
    sum((CASE WHEN plant_clean IN (0, 1) THEN 0 ELSE 1 END) + (CASE WHEN fruit_vegetable_clean IN (0, 1) THEN 0 ELSE 1 END) + (CASE WHEN protein_clean IN (0, 1) THEN 0 ELSE 1 END) + (CASE WHEN flavored_clean IN (0, 1) THEN 0 ELSE 1 END) + (CASE WHEN tea_clean IN (0, 1) THEN 0 ELSE 1 END) + (CASE WHEN carbonated_clean IN (0, 1) THEN 0 ELSE 1 END) + (CASE WHEN coffee_clean IN (0, 1) THEN 0 ELSE 1 END) + (CASE WHEN water_clean IN (0, 1) THEN 0 ELSE 1 END) + (CASE WHEN special_uses_clean IN (0, 1) THEN 0 ELSE 1 END)) AS bad
  FROM labeled_stores GROUP BY id
)
SELECT id, n::INT AS copies, d > 1 AS conflicting, blank_text, bad::INT AS bad_flags FROM g
WHERE n > 1 OR d > 1 OR blank_text OR bad > 0
