-- Strict 0.5 flags of every model row.
SELECT model, id, name, storetype, (CASE WHEN (plant IS NOT NULL AND NOT isnan(plant)) AND plant > 0.5 THEN 1 ELSE 0 END)::INT AS pred_plant, (CASE WHEN (juice IS NOT NULL AND NOT isnan(juice)) AND juice > 0.5 THEN 1 ELSE 0 END)::INT AS pred_juice, (CASE WHEN (protein IS NOT NULL AND NOT isnan(protein)) AND protein > 0.5 THEN 1 ELSE 0 END)::INT AS pred_protein, (CASE WHEN (flavored IS NOT NULL AND NOT isnan(flavored)) AND flavored > 0.5 THEN 1 ELSE 0 END)::INT AS pred_flavored, (CASE WHEN (tea IS NOT NULL AND NOT isnan(tea)) AND tea > 0.5 THEN 1 ELSE 0 END)::INT AS pred_tea, (CASE WHEN (carbonated IS NOT NULL AND NOT isnan(carbonated)) AND carbonated > 0.5 THEN 1 ELSE 0 END)::INT AS pred_carbonated, (CASE WHEN (coffee IS NOT NULL AND NOT isnan(coffee)) AND coffee > 0.5 THEN 1 ELSE 0 END)::INT AS pred_coffee, (CASE WHEN (water IS NOT NULL AND NOT isnan(water)) AND water > 0.5 THEN 1 ELSE 0 END)::INT AS pred_water, (CASE WHEN (special IS NOT NULL AND NOT isnan(special)) AND special > 0.5 THEN 1 ELSE 0 END)::INT AS pred_special FROM model_scores
