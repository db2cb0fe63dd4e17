-- Peak JVM heap and process RSS readings of every driver and executor, with host and cores.
WITH g AS (
  SELECT split_part(name, '.', 1) AS applicationId, split_part(name, '.', 2) AS executorId,
         replace(substr(name, length(split_part(name, '.', 1)) + length(split_part(name, '.', 2)) + 3), '.', '_') AS metric,
         TRY_CAST(gauge AS DOUBLE) AS reading
  FROM metric_updates
  WHERE kind = 'gauge' AND length(name) - length(replace(name, '.', '')) >= 2
),
peaks AS (
  SELECT applicationId, executorId,
         max(reading) FILTER (WHERE metric = 'jvm_heap_used') AS peak_heap_bytes,
         max(reading) FILTER (WHERE metric = 'ExecutorMetrics_ProcessTreeJVMRSSMemory') AS peak_rss_bytes
  FROM g WHERE metric IN ('jvm_heap_used', 'ExecutorMetrics_ProcessTreeJVMRSSMemory')
    AND reading IS NOT NULL AND NOT isnan(reading)
  GROUP BY ALL
),
hosts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id, executor_id
                                 ORDER BY registered_at DESC, host_name DESC, application_name DESC NULLS LAST) AS r
    FROM executor_inventory) WHERE r = 1
)
SELECT p.applicationId, p.executorId, h.host_name AS hostName, h.cores, p.peak_heap_bytes, p.peak_rss_bytes
FROM peaks p LEFT JOIN hosts h ON h.application_id = p.applicationId AND h.executor_id = p.executorId
