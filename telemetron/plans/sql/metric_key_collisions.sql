-- Raw names of one process that flatten to the same document key.
WITH names AS (
  SELECT name,
         CASE WHEN length(name) - length(replace(name, '.', '')) >= 2 THEN split_part(name, '.', 1) END AS applicationId,
         CASE WHEN length(name) - length(replace(name, '.', '')) >= 2 THEN split_part(name, '.', 2) END AS executorId,
         CASE WHEN length(name) - length(replace(name, '.', '')) >= 2
              THEN replace(substr(name, length(split_part(name, '.', 1)) + length(split_part(name, '.', 2)) + 3), '.', '_')
              ELSE name END AS metric
  FROM (SELECT DISTINCT name FROM metric_updates WHERE name IS NOT NULL)
)
SELECT applicationId, executorId, metric, list(name ORDER BY name) AS names, count(*)::INTEGER AS n
FROM names GROUP BY applicationId, executorId, metric HAVING count(*) >= 2
