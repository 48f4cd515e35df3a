-- Periods per store in which its nine published flags stayed the same.
WITH runs AS (
  SELECT DISTINCT id, published_at, [pred_plant, pred_juice, pred_protein, pred_flavored, pred_tea, pred_carbonated,
    pred_coffee, pred_water, pred_special] AS flags FROM published_labels
), starts AS (
  SELECT *, CASE WHEN lag(flags) OVER w IS DISTINCT FROM flags THEN 1 ELSE 0 END AS fresh
  FROM runs WINDOW w AS (PARTITION BY id ORDER BY published_at)
), numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY id ORDER BY published_at) AS period FROM starts
), periods AS (
  SELECT id, min(published_at) AS valid_from, count(*) AS runs, any_value(flags) AS f FROM numbered GROUP BY id, period
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, runs, f[1] AS pred_plant,
  f[2] AS pred_juice, f[3] AS pred_protein, f[4] AS pred_flavored, f[5] AS pred_tea, f[6] AS pred_carbonated,
  f[7] AS pred_coffee, f[8] AS pred_water, f[9] AS pred_special
FROM periods
