-- Per-cell accuracy and support-weighted metrics per model.
WITH uniq AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY model, id) AS n FROM model_scores) WHERE n = 1
), lab AS (
  SELECT * FROM (SELECT DISTINCT * FROM labeled_stores)
  WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM labeled_stores) GROUP BY id HAVING count(*) = 1)
), pairs AS (
  SELECT u.model, u.id, u.plant, u.juice, u.protein, u.flavored, u.tea, u.carbonated, u.coffee, u.water, u.special, lab.storetype AS l_storetype, lab.plant_clean, lab.fruit_vegetable_clean, lab.protein_clean, lab.flavored_clean, lab.tea_clean, lab.carbonated_clean, lab.coffee_clean, lab.water_clean, lab.special_uses_clean
  FROM uniq u JOIN lab ON u.id = lab.id
), agg AS (
  SELECT model, count(*) AS rows, sum((CASE WHEN (CASE WHEN (plant IS NOT NULL AND NOT isnan(plant)) AND plant > 0.5 THEN 1 ELSE 0 END) = plant_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (juice IS NOT NULL AND NOT isnan(juice)) AND juice > 0.5 THEN 1 ELSE 0 END) = fruit_vegetable_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (protein IS NOT NULL AND NOT isnan(protein)) AND protein > 0.5 THEN 1 ELSE 0 END) = protein_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (flavored IS NOT NULL AND NOT isnan(flavored)) AND flavored > 0.5 THEN 1 ELSE 0 END) = flavored_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (tea IS NOT NULL AND NOT isnan(tea)) AND tea > 0.5 THEN 1 ELSE 0 END) = tea_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (carbonated IS NOT NULL AND NOT isnan(carbonated)) AND carbonated > 0.5 THEN 1 ELSE 0 END) = carbonated_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (coffee IS NOT NULL AND NOT isnan(coffee)) AND coffee > 0.5 THEN 1 ELSE 0 END) = coffee_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (water IS NOT NULL AND NOT isnan(water)) AND water > 0.5 THEN 1 ELSE 0 END) = water_clean THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN (special IS NOT NULL AND NOT isnan(special)) AND special > 0.5 THEN 1 ELSE 0 END) = special_uses_clean THEN 1 ELSE 0 END)) AS correct, count(*) FILTER (WHERE (CASE WHEN (plant IS NOT NULL AND NOT isnan(plant)) AND plant > 0.5 THEN 1 ELSE 0 END) = 1 AND plant_clean = 1) AS tp0, count(*) FILTER (WHERE (CASE WHEN (plant IS NOT NULL AND NOT isnan(plant)) AND plant > 0.5 THEN 1 ELSE 0 END) = 1 AND plant_clean = 0) AS fp0, count(*) FILTER (WHERE (CASE WHEN (plant IS NOT NULL AND NOT isnan(plant)) AND plant > 0.5 THEN 1 ELSE 0 END) = 0 AND plant_clean = 1) AS fn0, count(*) FILTER (WHERE (CASE WHEN (juice IS NOT NULL AND NOT isnan(juice)) AND juice > 0.5 THEN 1 ELSE 0 END) = 1 AND fruit_vegetable_clean = 1) AS tp1, count(*) FILTER (WHERE (CASE WHEN (juice IS NOT NULL AND NOT isnan(juice)) AND juice > 0.5 THEN 1 ELSE 0 END) = 1 AND fruit_vegetable_clean = 0) AS fp1, count(*) FILTER (WHERE (CASE WHEN (juice IS NOT NULL AND NOT isnan(juice)) AND juice > 0.5 THEN 1 ELSE 0 END) = 0 AND fruit_vegetable_clean = 1) AS fn1, count(*) FILTER (WHERE (CASE WHEN (protein IS NOT NULL AND NOT isnan(protein)) AND protein > 0.5 THEN 1 ELSE 0 END) = 1 AND protein_clean = 1) AS tp2, count(*) FILTER (WHERE (CASE WHEN (protein IS NOT NULL AND NOT isnan(protein)) AND protein > 0.5 THEN 1 ELSE 0 END) = 1 AND protein_clean = 0) AS fp2, count(*) FILTER (WHERE (CASE WHEN (protein IS NOT NULL AND NOT isnan(protein)) AND protein > 0.5 THEN 1 ELSE 0 END) = 0 AND protein_clean = 1) AS fn2, count(*) FILTER (WHERE (CASE WHEN (flavored IS NOT NULL AND NOT isnan(flavored)) AND flavored > 0.5 THEN 1 ELSE 0 END) = 1 AND flavored_clean = 1) AS tp3, count(*) FILTER (WHERE (CASE WHEN (flavored IS NOT NULL AND NOT isnan(flavored)) AND flavored > 0.5 THEN 1 ELSE 0 END) = 1 AND flavored_clean = 0) AS fp3, count(*) FILTER (WHERE (CASE WHEN (flavored IS NOT NULL AND NOT isnan(flavored)) AND flavored > 0.5 THEN 1 ELSE 0 END) = 0 AND flavored_clean = 1) AS fn3, count(*) FILTER (WHERE (CASE WHEN (tea IS NOT NULL AND NOT isnan(tea)) AND tea > 0.5 THEN 1 ELSE 0 END) = 1 AND tea_clean = 1) AS tp4, count(*) FILTER (WHERE (CASE WHEN (tea IS NOT NULL AND NOT isnan(tea)) AND tea > 0.5 THEN 1 ELSE 0 END) = 1 AND tea_clean = 0) AS fp4, count(*) FILTER (WHERE (CASE WHEN (tea IS NOT NULL AND NOT isnan(tea)) AND tea > 0.5 THEN 1 ELSE 0 END) = 0 AND tea_clean = 1) AS fn4, count(*) FILTER (WHERE (CASE WHEN (carbonated IS NOT NULL AND NOT isnan(carbonated)) AND carbonated > 0.5 THEN 1 ELSE 0 END) = 1 AND carbonated_clean = 1) AS tp5, count(*) FILTER (WHERE (CASE WHEN (carbonated IS NOT NULL AND NOT isnan(carbonated)) AND carbonated > 0.5 THEN 1 ELSE 0 END) = 1 AND carbonated_clean = 0) AS fp5, count(*) FILTER (WHERE (CASE WHEN (carbonated IS NOT NULL AND NOT isnan(carbonated)) AND carbonated > 0.5 THEN 1 ELSE 0 END) = 0 AND carbonated_clean = 1) AS fn5, count(*) FILTER (WHERE (CASE WHEN (coffee IS NOT NULL AND NOT isnan(coffee)) AND coffee > 0.5 THEN 1 ELSE 0 END) = 1 AND coffee_clean = 1) AS tp6, count(*) FILTER (WHERE (CASE WHEN (coffee IS NOT NULL AND NOT isnan(coffee)) AND coffee > 0.5 THEN 1 ELSE 0 END) = 1 AND coffee_clean = 0) AS fp6, count(*) FILTER (WHERE (CASE WHEN (coffee IS NOT NULL AND NOT isnan(coffee)) AND coffee > 0.5 THEN 1 ELSE 0 END) = 0 AND coffee_clean = 1) AS fn6, count(*) FILTER (WHERE (CASE WHEN (water IS NOT NULL AND NOT isnan(water)) AND water > 0.5 THEN 1 ELSE 0 END) = 1 AND water_clean = 1) AS tp7, count(*) FILTER (WHERE (CASE WHEN (water IS NOT NULL AND NOT isnan(water)) AND water > 0.5 THEN 1 ELSE 0 END) = 1 AND water_clean = 0) AS fp7, count(*) FILTER (WHERE (CASE WHEN (water IS NOT NULL AND NOT isnan(water)) AND water > 0.5 THEN 1 ELSE 0 END) = 0 AND water_clean = 1) AS fn7, count(*) FILTER (WHERE (CASE WHEN (special IS NOT NULL AND NOT isnan(special)) AND special > 0.5 THEN 1 ELSE 0 END) = 1 AND special_uses_clean = 1) AS tp8, count(*) FILTER (WHERE (CASE WHEN (special IS NOT NULL AND NOT isnan(special)) AND special > 0.5 THEN 1 ELSE 0 END) = 1 AND special_uses_clean = 0) AS fp8, count(*) FILTER (WHERE (CASE WHEN (special IS NOT NULL AND NOT isnan(special)) AND special > 0.5 THEN 1 ELSE 0 END) = 0 AND special_uses_clean = 1) AS fn8
  FROM pairs WHERE plant_clean IN (0, 1) AND fruit_vegetable_clean IN (0, 1) AND protein_clean IN (0, 1) AND flavored_clean IN (0, 1) AND tea_clean IN (0, 1) AND carbonated_clean IN (0, 1) AND coffee_clean IN (0, 1) AND water_clean IN (0, 1) AND special_uses_clean IN (0, 1) GROUP BY model
), per AS (
  SELECT *, coalesce(CASE WHEN tp0 + fp0 > 0 THEN tp0 / (tp0 + fp0) END, 0) AS p0, coalesce(CASE WHEN tp0 + fn0 > 0 THEN tp0 / (tp0 + fn0) END, 0) AS r0, coalesce(CASE WHEN tp1 + fp1 > 0 THEN tp1 / (tp1 + fp1) END, 0) AS p1, coalesce(CASE WHEN tp1 + fn1 > 0 THEN tp1 / (tp1 + fn1) END, 0) AS r1, coalesce(CASE WHEN tp2 + fp2 > 0 THEN tp2 / (tp2 + fp2) END, 0) AS p2, coalesce(CASE WHEN tp2 + fn2 > 0 THEN tp2 / (tp2 + fn2) END, 0) AS r2, coalesce(CASE WHEN tp3 + fp3 > 0 THEN tp3 / (tp3 + fp3) END, 0) AS p3, coalesce(CASE WHEN tp3 + fn3 > 0 THEN tp3 / (tp3 + fn3) END, 0) AS r3, coalesce(CASE WHEN tp4 + fp4 > 0 THEN tp4 / (tp4 + fp4) END, 0) AS p4, coalesce(CASE WHEN tp4 + fn4 > 0 THEN tp4 / (tp4 + fn4) END, 0) AS r4, coalesce(CASE WHEN tp5 + fp5 > 0 THEN tp5 / (tp5 + fp5) END, 0) AS p5, coalesce(CASE WHEN tp5 + fn5 > 0 THEN tp5 / (tp5 + fn5) END, 0) AS r5, coalesce(CASE WHEN tp6 + fp6 > 0 THEN tp6 / (tp6 + fp6) END, 0) AS p6, coalesce(CASE WHEN tp6 + fn6 > 0 THEN tp6 / (tp6 + fn6) END, 0) AS r6, coalesce(CASE WHEN tp7 + fp7 > 0 THEN tp7 / (tp7 + fp7) END, 0) AS p7, coalesce(CASE WHEN tp7 + fn7 > 0 THEN tp7 / (tp7 + fn7) END, 0) AS r7, coalesce(CASE WHEN tp8 + fp8 > 0 THEN tp8 / (tp8 + fp8) END, 0) AS p8, coalesce(CASE WHEN tp8 + fn8 > 0 THEN tp8 / (tp8 + fn8) END, 0) AS r8
  FROM agg
), per2 AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0, tp0 + fn0 AS sup0, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1, tp1 + fn1 AS sup1, CASE WHEN p2 + r2 > 0 THEN 2 * p2 * r2 / (p2 + r2) ELSE 0 END AS f2, tp2 + fn2 AS sup2, CASE WHEN p3 + r3 > 0 THEN 2 * p3 * r3 / (p3 + r3) ELSE 0 END AS f3, tp3 + fn3 AS sup3, CASE WHEN p4 + r4 > 0 THEN 2 * p4 * r4 / (p4 + r4) ELSE 0 END AS f4, tp4 + fn4 AS sup4, CASE WHEN p5 + r5 > 0 THEN 2 * p5 * r5 / (p5 + r5) ELSE 0 END AS f5, tp5 + fn5 AS sup5, CASE WHEN p6 + r6 > 0 THEN 2 * p6 * r6 / (p6 + r6) ELSE 0 END AS f6, tp6 + fn6 AS sup6, CASE WHEN p7 + r7 > 0 THEN 2 * p7 * r7 / (p7 + r7) ELSE 0 END AS f7, tp7 + fn7 AS sup7, CASE WHEN p8 + r8 > 0 THEN 2 * p8 * r8 / (p8 + r8) ELSE 0 END AS f8, tp8 + fn8 AS sup8
  FROM per
)
SELECT model, rows::BIGINT AS rows, correct / (rows * 9) AS accuracy, CASE WHEN sup0 + sup1 + sup2 + sup3 + sup4 + sup5 + sup6 + sup7 + sup8 > 0 THEN (sup0 * p0 + sup1 * p1 + sup2 * p2 + sup3 * p3 + sup4 * p4 + sup5 * p5 + sup6 * p6 + sup7 * p7 + sup8 * p8) / (sup0 + sup1 + sup2 + sup3 + sup4 + sup5 + sup6 + sup7 + sup8) ELSE 0 END AS weighted_precision, CASE WHEN sup0 + sup1 + sup2 + sup3 + sup4 + sup5 + sup6 + sup7 + sup8 > 0 THEN (sup0 * r0 + sup1 * r1 + sup2 * r2 + sup3 * r3 + sup4 * r4 + sup5 * r5 + sup6 * r6 + sup7 * r7 + sup8 * r8) / (sup0 + sup1 + sup2 + sup3 + sup4 + sup5 + sup6 + sup7 + sup8) ELSE 0 END AS weighted_recall, CASE WHEN sup0 + sup1 + sup2 + sup3 + sup4 + sup5 + sup6 + sup7 + sup8 > 0 THEN (sup0 * f0 + sup1 * f1 + sup2 * f2 + sup3 * f3 + sup4 * f4 + sup5 * f5 + sup6 * f6 + sup7 * f7 + sup8 * f8) / (sup0 + sup1 + sup2 + sup3 + sup4 + sup5 + sup6 + sup7 + sup8) ELSE 0 END AS weighted_f1 FROM per2
