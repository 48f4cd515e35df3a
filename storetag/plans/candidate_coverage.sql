-- Candidate stores per store type and how many each base model scored once.
WITH cand AS (
  SELECT DISTINCT coalesce(s.id, '') AS id, coalesce(s.category1_new, '') AS storetype
  FROM stores s
  WHERE s.appcode LIKE '%,%' AND (s.appcode LIKE '%高德%' OR s.appcode LIKE '%腾讯%' OR s.appcode LIKE '%百度%')
), uniq AS (
  SELECT model, id FROM model_scores GROUP BY model, id HAVING count(*) = 1
), models AS (SELECT DISTINCT model FROM model_scores)
SELECT m.model, c.storetype, count(*)::BIGINT AS candidates, count(u.id)::BIGINT AS scored, count(u.id) / count(*) AS share
FROM cand c CROSS JOIN models m LEFT JOIN uniq u ON u.model = m.model AND u.id = c.id
GROUP BY m.model, c.storetype
