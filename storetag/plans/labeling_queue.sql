-- Stores without hand labels by the number of labels that the models disagree on.
WITH counting AS (
  SELECT * FROM model_scores WHERE model IN ('proto', 'matching', 'siamese') AND id NOT IN (SELECT id FROM labeled_stores)
  QUALIFY count(*) OVER (PARTITION BY model, id) = 1
), stores AS (
  SELECT id, count(*)::INT AS models,
    arg_min({'name': name, 'storetype': storetype}, list_position(['proto', 'matching', 'siamese'], model)) AS a,
    (coalesce((max(CASE WHEN plant IS NOT NULL AND NOT isnan(plant) THEN plant > 0.5 END) <> min(CASE WHEN plant IS NOT NULL AND NOT isnan(plant) THEN plant > 0.5 END))::INT, 0) +
      coalesce((max(CASE WHEN juice IS NOT NULL AND NOT isnan(juice) THEN juice > 0.5 END) <> min(CASE WHEN juice IS NOT NULL AND NOT isnan(juice) THEN juice > 0.5 END))::INT, 0) +
      coalesce((max(CASE WHEN protein IS NOT NULL AND NOT isnan(protein) THEN protein > 0.5 END) <> min(CASE WHEN protein IS NOT NULL AND NOT isnan(protein) THEN protein > 0.5 END))::INT, 0) +
      coalesce((max(CASE WHEN flavored IS NOT NULL AND NOT isnan(flavored) THEN flavored > 0.5 END) <> min(CASE WHEN flavored IS NOT NULL AND NOT isnan(flavored) THEN flavored > 0.5 END))::INT, 0) +
      coalesce((max(CASE WHEN tea IS NOT NULL AND NOT isnan(tea) THEN tea > 0.5 END) <> min(CASE WHEN tea IS NOT NULL AND NOT isnan(tea) THEN tea > 0.5 END))::INT, 0) +
      coalesce((max(CASE WHEN carbonated IS NOT NULL AND NOT isnan(carbonated) THEN carbonated > 0.5 END) <> min(CASE WHEN carbonated IS NOT NULL AND NOT isnan(carbonated) THEN carbonated > 0.5 END))::INT, 0) +
      coalesce((max(CASE WHEN coffee IS NOT NULL AND NOT isnan(coffee) THEN coffee > 0.5 END) <> min(CASE WHEN coffee IS NOT NULL AND NOT isnan(coffee) THEN coffee > 0.5 END))::INT, 0) +
      coalesce((max(CASE WHEN water IS NOT NULL AND NOT isnan(water) THEN water > 0.5 END) <> min(CASE WHEN water IS NOT NULL AND NOT isnan(water) THEN water > 0.5 END))::INT, 0) +
      coalesce((max(CASE WHEN special IS NOT NULL AND NOT isnan(special) THEN special > 0.5 END) <> min(CASE WHEN special IS NOT NULL AND NOT isnan(special) THEN special > 0.5 END))::INT, 0))::INT AS disputed
  FROM counting GROUP BY id
)
SELECT row_number() OVER (ORDER BY disputed DESC, id) AS position, id, a.name AS name, a.storetype AS storetype, models, disputed
FROM stores
