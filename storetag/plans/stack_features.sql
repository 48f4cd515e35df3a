-- Base-model scores beside the true flag per store and label.
WITH uniq AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY model, id) AS n FROM model_scores) WHERE n = 1
), lab AS (
  SELECT * FROM (SELECT DISTINCT * FROM labeled_stores)
  WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM labeled_stores) GROUP BY id HAVING count(*) = 1)
)
SELECT lab.id, 'plant_clean' AS label, p.plant AS score_proto, m.plant AS score_matching, si.plant AS score_siamese, lab.plant_clean AS target FROM lab LEFT JOIN (SELECT * FROM uniq WHERE model = 'proto') p ON lab.id = p.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'matching') m ON lab.id = m.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'siamese') si ON lab.id = si.id WHERE lab.plant_clean IN (0, 1)
UNION ALL SELECT lab.id, 'fruit_vegetable_clean' AS label, p.juice AS score_proto, m.juice AS score_matching, si.juice AS score_siamese, lab.fruit_vegetable_clean AS target FROM lab LEFT JOIN (SELECT * FROM uniq WHERE model = 'proto') p ON lab.id = p.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'matching') m ON lab.id = m.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'siamese') si ON lab.id = si.id WHERE lab.fruit_vegetable_clean IN (0, 1)
UNION ALL SELECT lab.id, 'protein_clean' AS label, p.protein AS score_proto, m.protein AS score_matching, si.protein AS score_siamese, lab.protein_clean AS target FROM lab LEFT JOIN (SELECT * FROM uniq WHERE model = 'proto') p ON lab.id = p.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'matching') m ON lab.id = m.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'siamese') si ON lab.id = si.id WHERE lab.protein_clean IN (0, 1)
UNION ALL SELECT lab.id, 'flavored_clean' AS label, p.flavored AS score_proto, m.flavored AS score_matching, si.flavored AS score_siamese, lab.flavored_clean AS target FROM lab LEFT JOIN (SELECT * FROM uniq WHERE model = 'proto') p ON lab.id = p.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'matching') m ON lab.id = m.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'siamese') si ON lab.id = si.id WHERE lab.flavored_clean IN (0, 1)
UNION ALL SELECT lab.id, 'tea_clean' AS label, p.tea AS score_proto, m.tea AS score_matching, si.tea AS score_siamese, lab.tea_clean AS target FROM lab LEFT JOIN (SELECT * FROM uniq WHERE model = 'proto') p ON lab.id = p.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'matching') m ON lab.id = m.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'siamese') si ON lab.id = si.id WHERE lab.tea_clean IN (0, 1)
UNION ALL SELECT lab.id, 'carbonated_clean' AS label, p.carbonated AS score_proto, m.carbonated AS score_matching, si.carbonated AS score_siamese, lab.carbonated_clean AS target FROM lab LEFT JOIN (SELECT * FROM uniq WHERE model = 'proto') p ON lab.id = p.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'matching') m ON lab.id = m.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'siamese') si ON lab.id = si.id WHERE lab.carbonated_clean IN (0, 1)
UNION ALL SELECT lab.id, 'coffee_clean' AS label, p.coffee AS score_proto, m.coffee AS score_matching, si.coffee AS score_siamese, lab.coffee_clean AS target FROM lab LEFT JOIN (SELECT * FROM uniq WHERE model = 'proto') p ON lab.id = p.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'matching') m ON lab.id = m.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'siamese') si ON lab.id = si.id WHERE lab.coffee_clean IN (0, 1)
UNION ALL SELECT lab.id, 'water_clean' AS label, p.water AS score_proto, m.water AS score_matching, si.water AS score_siamese, lab.water_clean AS target FROM lab LEFT JOIN (SELECT * FROM uniq WHERE model = 'proto') p ON lab.id = p.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'matching') m ON lab.id = m.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'siamese') si ON lab.id = si.id WHERE lab.water_clean IN (0, 1)
UNION ALL SELECT lab.id, 'special_uses_clean' AS label, p.special AS score_proto, m.special AS score_matching, si.special AS score_siamese, lab.special_uses_clean AS target FROM lab LEFT JOIN (SELECT * FROM uniq WHERE model = 'proto') p ON lab.id = p.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'matching') m ON lab.id = m.id LEFT JOIN (SELECT * FROM uniq WHERE model = 'siamese') si ON lab.id = si.id WHERE lab.special_uses_clean IN (0, 1)
