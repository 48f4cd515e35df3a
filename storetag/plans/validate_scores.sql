-- Model output rows that cannot be combined.
WITH g AS (
  SELECT model, id, count(*) AS n,
    sum((CASE WHEN (plant IS NOT NULL AND NOT isnan(plant)) AND plant >= 0 AND plant <= 1 THEN 0 ELSE 1 END) + (CASE WHEN (juice IS NOT NULL AND NOT isnan(juice)) AND juice >= 0 AND juice <= 1 THEN 0 ELSE 1 END) + (CASE WHEN (protein IS NOT NULL AND NOT isnan(protein)) AND protein >= 0 AND protein <= 1 THEN 0 ELSE 1 END) + (CASE WHEN (flavored IS NOT NULL AND NOT isnan(flavored)) AND flavored >= 0 AND flavored <= 1 THEN 0 ELSE 1 END) + (CASE WHEN (tea IS NOT NULL AND NOT isnan(tea)) AND tea >= 0 AND tea <= 1 THEN 0 ELSE 1 END) + (CASE WHEN (carbonated IS NOT NULL AND NOT isnan(carbonated)) AND carbonated >= 0 AND carbonated <= 1 THEN 0 ELSE 1 END) + (CASE WHEN (coffee IS NOT NULL AND NOT isnan(coffee)) AND coffee >= 0 AND coffee <= 1 THEN 0 ELSE 1 END) + (CASE WHEN (water IS NOT NULL AND NOT isnan(water)) AND water >= 0 AND water <= 1 THEN 0 ELSE 1 END) + (CASE WHEN (special IS NOT NULL AND NOT isnan(special)) AND special >= 0 AND special <= 1 THEN 0 ELSE 1 END)) AS bad,
    bool_or(name IS NULL OR name = '' OR storetype IS NULL OR storetype = '') AS blank_attrs
  FROM model_scores GROUP BY model, id
)
SELECT model, id, n > 1 AS repeated, bad::INT AS bad_scores, blank_attrs FROM g
WHERE n > 1 OR bad > 0 OR blank_attrs
