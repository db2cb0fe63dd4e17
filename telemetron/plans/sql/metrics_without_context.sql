-- Metric names whose process has no inventory registration.
WITH per_name AS (
  SELECT name, count(DISTINCT seq) AS updates FROM metric_updates WHERE name IS NOT NULL GROUP BY name
),
named AS (
  SELECT name, split_part(name, '.', 1) AS applicationId, split_part(name, '.', 2) AS executorId, updates
  FROM per_name WHERE length(name) - length(replace(name, '.', '')) >= 2
)
SELECT name, applicationId, executorId, updates FROM named n
WHERE NOT EXISTS (SELECT 1 FROM executor_inventory i
                  WHERE i.application_id = n.applicationId AND i.executor_id = n.executorId)
