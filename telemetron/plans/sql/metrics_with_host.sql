-- Every metric name with the host and application name of its inventory registration.
WITH names AS (
  SELECT name,
         CASE WHEN length(name) - length(replace(name, '.', '')) >= 2 THEN split_part(name, '.', 1) END AS applicationId,
         CASE WHEN length(name) - length(replace(name, '.', '')) >= 2 THEN split_part(name, '.', 2) END AS executorId,
         CASE WHEN length(name) - length(replace(name, '.', '')) >= 2
              THEN replace(substr(name, length(split_part(name, '.', 1)) + length(split_part(name, '.', 2)) + 3), '.', '_')
              ELSE name END AS metric
  FROM (SELECT DISTINCT name FROM metric_updates WHERE name IS NOT NULL)
),
hosts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id, executor_id
                                 ORDER BY registered_at DESC, host_name DESC, application_name DESC NULLS LAST) AS r
    FROM executor_inventory) WHERE r = 1
)
SELECT n.name, n.applicationId, n.executorId, n.metric, h.host_name AS hostName, h.application_name AS applicationName
FROM names n LEFT JOIN hosts h ON h.application_id = n.applicationId AND h.executor_id = n.executorId
