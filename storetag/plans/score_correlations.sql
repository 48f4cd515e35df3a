-- Pearson correlation of every pair of score columns per model.
SELECT model, 'plant' AS column_a, 'juice' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(plant) THEN plant END, CASE WHEN NOT isnan(juice) THEN juice END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'plant' AS column_a, 'protein' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(plant) THEN plant END, CASE WHEN NOT isnan(protein) THEN protein END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'plant' AS column_a, 'flavored' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(plant) THEN plant END, CASE WHEN NOT isnan(flavored) THEN flavored END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'plant' AS column_a, 'tea' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(plant) THEN plant END, CASE WHEN NOT isnan(tea) THEN tea END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'plant' AS column_a, 'carbonated' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(plant) THEN plant END, CASE WHEN NOT isnan(carbonated) THEN carbonated END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'plant' AS column_a, 'coffee' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(plant) THEN plant END, CASE WHEN NOT isnan(coffee) THEN coffee END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'plant' AS column_a, 'water' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(water) THEN water END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(water) THEN water END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(plant) THEN plant END, CASE WHEN NOT isnan(water) THEN water END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'plant' AS column_a, 'special' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(plant) THEN plant END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(plant) THEN plant END, CASE WHEN NOT isnan(special) THEN special END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'juice' AS column_a, 'protein' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL AND CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL AND CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(juice) THEN juice END, CASE WHEN NOT isnan(protein) THEN protein END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'juice' AS column_a, 'flavored' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL AND CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL AND CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(juice) THEN juice END, CASE WHEN NOT isnan(flavored) THEN flavored END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'juice' AS column_a, 'tea' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL AND CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL AND CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(juice) THEN juice END, CASE WHEN NOT isnan(tea) THEN tea END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'juice' AS column_a, 'carbonated' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL AND CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL AND CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(juice) THEN juice END, CASE WHEN NOT isnan(carbonated) THEN carbonated END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'juice' AS column_a, 'coffee' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL AND CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL AND CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(juice) THEN juice END, CASE WHEN NOT isnan(coffee) THEN coffee END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'juice' AS column_a, 'water' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL AND CASE WHEN NOT isnan(water) THEN water END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL AND CASE WHEN NOT isnan(water) THEN water END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(juice) THEN juice END, CASE WHEN NOT isnan(water) THEN water END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'juice' AS column_a, 'special' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(juice) THEN juice END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(juice) THEN juice END, CASE WHEN NOT isnan(special) THEN special END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'protein' AS column_a, 'flavored' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL AND CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL AND CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(protein) THEN protein END, CASE WHEN NOT isnan(flavored) THEN flavored END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'protein' AS column_a, 'tea' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL AND CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL AND CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(protein) THEN protein END, CASE WHEN NOT isnan(tea) THEN tea END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'protein' AS column_a, 'carbonated' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL AND CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL AND CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(protein) THEN protein END, CASE WHEN NOT isnan(carbonated) THEN carbonated END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'protein' AS column_a, 'coffee' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL AND CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL AND CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(protein) THEN protein END, CASE WHEN NOT isnan(coffee) THEN coffee END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'protein' AS column_a, 'water' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL AND CASE WHEN NOT isnan(water) THEN water END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL AND CASE WHEN NOT isnan(water) THEN water END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(protein) THEN protein END, CASE WHEN NOT isnan(water) THEN water END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'protein' AS column_a, 'special' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(protein) THEN protein END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(protein) THEN protein END, CASE WHEN NOT isnan(special) THEN special END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'flavored' AS column_a, 'tea' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL AND CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL AND CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(flavored) THEN flavored END, CASE WHEN NOT isnan(tea) THEN tea END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'flavored' AS column_a, 'carbonated' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL AND CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL AND CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(flavored) THEN flavored END, CASE WHEN NOT isnan(carbonated) THEN carbonated END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'flavored' AS column_a, 'coffee' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL AND CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL AND CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(flavored) THEN flavored END, CASE WHEN NOT isnan(coffee) THEN coffee END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'flavored' AS column_a, 'water' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL AND CASE WHEN NOT isnan(water) THEN water END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL AND CASE WHEN NOT isnan(water) THEN water END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(flavored) THEN flavored END, CASE WHEN NOT isnan(water) THEN water END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'flavored' AS column_a, 'special' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(flavored) THEN flavored END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(flavored) THEN flavored END, CASE WHEN NOT isnan(special) THEN special END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'tea' AS column_a, 'carbonated' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL AND CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL AND CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(tea) THEN tea END, CASE WHEN NOT isnan(carbonated) THEN carbonated END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'tea' AS column_a, 'coffee' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL AND CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL AND CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(tea) THEN tea END, CASE WHEN NOT isnan(coffee) THEN coffee END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'tea' AS column_a, 'water' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL AND CASE WHEN NOT isnan(water) THEN water END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL AND CASE WHEN NOT isnan(water) THEN water END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(tea) THEN tea END, CASE WHEN NOT isnan(water) THEN water END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'tea' AS column_a, 'special' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(tea) THEN tea END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(tea) THEN tea END, CASE WHEN NOT isnan(special) THEN special END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'carbonated' AS column_a, 'coffee' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL AND CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL AND CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(carbonated) THEN carbonated END, CASE WHEN NOT isnan(coffee) THEN coffee END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'carbonated' AS column_a, 'water' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL AND CASE WHEN NOT isnan(water) THEN water END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL AND CASE WHEN NOT isnan(water) THEN water END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(carbonated) THEN carbonated END, CASE WHEN NOT isnan(water) THEN water END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'carbonated' AS column_a, 'special' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(carbonated) THEN carbonated END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(carbonated) THEN carbonated END, CASE WHEN NOT isnan(special) THEN special END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'coffee' AS column_a, 'water' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL AND CASE WHEN NOT isnan(water) THEN water END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL AND CASE WHEN NOT isnan(water) THEN water END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(coffee) THEN coffee END, CASE WHEN NOT isnan(water) THEN water END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'coffee' AS column_a, 'special' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(coffee) THEN coffee END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(coffee) THEN coffee END, CASE WHEN NOT isnan(special) THEN special END) END AS correlation
  FROM model_scores GROUP BY model
UNION ALL SELECT model, 'water' AS column_a, 'special' AS column_b,
    count(*) FILTER (WHERE CASE WHEN NOT isnan(water) THEN water END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL)::BIGINT AS rows,
    CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(water) THEN water END IS NOT NULL AND CASE WHEN NOT isnan(special) THEN special END IS NOT NULL) >= 2 THEN corr(CASE WHEN NOT isnan(water) THEN water END, CASE WHEN NOT isnan(special) THEN special END) END AS correlation
  FROM model_scores GROUP BY model
