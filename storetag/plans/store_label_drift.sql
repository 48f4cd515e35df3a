-- The strict-majority vote against the last published run, per store and label.
WITH uniq AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY model, id) AS n FROM model_scores) WHERE n = 1
), vrows AS (SELECT * FROM uniq WHERE model IN ('proto', 'siamese')), vg AS (
  SELECT id, count(*) AS n,
    arg_min({'name': name, 'storetype': storetype}, CASE model WHEN 'proto' THEN 0 WHEN 'siamese' THEN 1 END) AS attrs,
    sum(CASE WHEN (plant IS NOT NULL AND NOT isnan(plant)) THEN plant END) AS s_plant, count(*) FILTER (WHERE (plant IS NOT NULL AND NOT isnan(plant))) AS c_plant,
    sum(CASE WHEN (juice IS NOT NULL AND NOT isnan(juice)) THEN juice END) AS s_juice, count(*) FILTER (WHERE (juice IS NOT NULL AND NOT isnan(juice))) AS c_juice,
    sum(CASE WHEN (protein IS NOT NULL AND NOT isnan(protein)) THEN protein END) AS s_protein, count(*) FILTER (WHERE (protein IS NOT NULL AND NOT isnan(protein))) AS c_protein,
    sum(CASE WHEN (flavored IS NOT NULL AND NOT isnan(flavored)) THEN flavored END) AS s_flavored, count(*) FILTER (WHERE (flavored IS NOT NULL AND NOT isnan(flavored))) AS c_flavored,
    sum(CASE WHEN (tea IS NOT NULL AND NOT isnan(tea)) THEN tea END) AS s_tea, count(*) FILTER (WHERE (tea IS NOT NULL AND NOT isnan(tea))) AS c_tea,
    sum(CASE WHEN (carbonated IS NOT NULL AND NOT isnan(carbonated)) THEN carbonated END) AS s_carbonated, count(*) FILTER (WHERE (carbonated IS NOT NULL AND NOT isnan(carbonated))) AS c_carbonated,
    sum(CASE WHEN (coffee IS NOT NULL AND NOT isnan(coffee)) THEN coffee END) AS s_coffee, count(*) FILTER (WHERE (coffee IS NOT NULL AND NOT isnan(coffee))) AS c_coffee,
    sum(CASE WHEN (water IS NOT NULL AND NOT isnan(water)) THEN water END) AS s_water, count(*) FILTER (WHERE (water IS NOT NULL AND NOT isnan(water))) AS c_water,
    sum(CASE WHEN (special IS NOT NULL AND NOT isnan(special)) THEN special END) AS s_special, count(*) FILTER (WHERE (special IS NOT NULL AND NOT isnan(special))) AS c_special
  FROM vrows GROUP BY id
), vote AS (
  SELECT id, attrs.name AS name, attrs.storetype AS storetype, (CASE WHEN n = 2 AND c_plant = 2 AND s_plant > 1.0 THEN 1 ELSE 0 END)::INT AS pred_plant, (CASE WHEN n = 2 AND c_juice = 2 AND s_juice > 1.0 THEN 1 ELSE 0 END)::INT AS pred_juice, (CASE WHEN n = 2 AND c_protein = 2 AND s_protein > 1.0 THEN 1 ELSE 0 END)::INT AS pred_protein, (CASE WHEN n = 2 AND c_flavored = 2 AND s_flavored > 1.0 THEN 1 ELSE 0 END)::INT AS pred_flavored, (CASE WHEN n = 2 AND c_tea = 2 AND s_tea > 1.0 THEN 1 ELSE 0 END)::INT AS pred_tea, (CASE WHEN n = 2 AND c_carbonated = 2 AND s_carbonated > 1.0 THEN 1 ELSE 0 END)::INT AS pred_carbonated, (CASE WHEN n = 2 AND c_coffee = 2 AND s_coffee > 1.0 THEN 1 ELSE 0 END)::INT AS pred_coffee, (CASE WHEN n = 2 AND c_water = 2 AND s_water > 1.0 THEN 1 ELSE 0 END)::INT AS pred_water, (CASE WHEN n = 2 AND c_special = 2 AND s_special > 1.0 THEN 1 ELSE 0 END)::INT AS pred_special
  FROM vg
), previous AS (
  SELECT DISTINCT ON (id) * FROM published_labels WHERE published_at = (SELECT max(published_at) FROM published_labels)
), runs AS (
  SELECT coalesce(p.id, v.id) AS id, [p.pred_plant, p.pred_juice, p.pred_protein, p.pred_flavored, p.pred_tea, p.pred_carbonated, p.pred_coffee, p.pred_water, p.pred_special] AS old,
    [v.pred_plant, v.pred_juice, v.pred_protein, v.pred_flavored, v.pred_tea, v.pred_carbonated, v.pred_coffee, v.pred_water, v.pred_special] AS new
  FROM previous p FULL JOIN vote v ON p.id = v.id
)
SELECT id, i::INT AS position, ['pred_plant', 'pred_juice', 'pred_protein', 'pred_flavored', 'pred_tea', 'pred_carbonated', 'pred_coffee', 'pred_water', 'pred_special'][i + 1] AS label,
  old[i + 1] AS previous, new[i + 1] AS current, old[i + 1] <> new[i + 1] AS disagrees
FROM runs CROSS JOIN range(9) r(i)
