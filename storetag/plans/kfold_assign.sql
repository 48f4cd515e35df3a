-- Five contiguous folds of the sorted labeled ids.
WITH ids AS (SELECT DISTINCT id FROM labeled_stores)
SELECT id, ntile(5) OVER (ORDER BY id)::INT AS fold FROM ids
