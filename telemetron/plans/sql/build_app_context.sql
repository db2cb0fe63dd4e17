-- Application identity and driver/executor hosts of every logged application.
WITH positioned AS (
  SELECT path, line_no, line,
         regexp_replace(regexp_extract(path, '([^/]*)/[^/]*$', 1), '^eventlog_v2_', '') AS log_id,
         row_number() OVER (
           PARTITION BY regexp_replace(regexp_extract(path, '([^/]*)/[^/]*$', 1), '^eventlog_v2_', '')
           ORDER BY TRY_CAST(regexp_extract(path, '(^|/)events_([0-9]+)_[^/]*$', 2) AS BIGINT), path, line_no) AS seq,
         coalesce(try(json_type(line)) = 'OBJECT' AND try(json_type(line, '$.Event')) = 'VARCHAR', false) AS good
  FROM event_log
),
events AS (
  SELECT log_id, seq, json_extract_string(line, '$.Event') AS event_type, line AS payload
  FROM positioned WHERE good
),
apps AS (
  SELECT l.log_id,
         CASE WHEN s.log_id IS NULL THEN l.log_id ELSE s.app_id END AS applicationId,
         CASE WHEN s.log_id IS NULL THEN '' ELSE s.app_name END AS applicationName,
         e.host AS driver_host
  FROM (SELECT DISTINCT log_id FROM events) l
  LEFT JOIN (SELECT log_id, arg_min(json_extract_string(payload, '$."App ID"'), seq) AS app_id,
                    arg_min(json_extract_string(payload, '$."App Name"'), seq) AS app_name
             FROM events WHERE event_type = 'SparkListenerApplicationStart' GROUP BY log_id) s USING (log_id)
  LEFT JOIN (SELECT log_id, arg_min(
               list_filter(CAST(json_extract(payload, '$."Spark Properties"') AS VARCHAR[][]),
                           lambda p: p[1] = 'spark.driver.host')[1][2], seq) AS host
             FROM events WHERE event_type = 'SparkListenerEnvironmentUpdate' GROUP BY log_id) e USING (log_id)
),
context AS (
  SELECT log_id, applicationId, applicationName, 'driver' AS executorId, driver_host AS hostName FROM apps
  UNION ALL
  SELECT x.log_id, a.applicationId, a.applicationName, x.executorId, x.hostName
  FROM (SELECT log_id, json_extract_string(payload, '$."Executor ID"') AS executorId,
               arg_max(json_extract_string(payload, '$."Executor Info".Host'), seq) AS hostName
        FROM events WHERE event_type = 'SparkListenerExecutorAdded' GROUP BY ALL) x
  JOIN apps a USING (log_id)
)
SELECT log_id, applicationId, applicationName, executorId, hostName FROM context
