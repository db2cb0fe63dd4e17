-- Bulk batch and position of every event document: 1000 documents, 30 s from opening, or application end.
WITH RECURSIVE positioned AS (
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
),
kept AS (
  SELECT e.*, a.applicationId, a.applicationName, a.driver_host,
    CASE e.event_type
      WHEN 'SparkListenerJobStart' THEN json_extract_string(payload, '$."Submission Time"')
      WHEN 'SparkListenerJobEnd' THEN json_extract_string(payload, '$."Completion Time"')
      WHEN 'SparkListenerStageSubmitted' THEN json_extract_string(payload, '$."Stage Info"."Submission Time"')
      WHEN 'SparkListenerStageCompleted' THEN json_extract_string(payload, '$."Stage Info"."Completion Time"')
      WHEN 'SparkListenerTaskStart' THEN json_extract_string(payload, '$."Task Info"."Launch Time"')
      WHEN 'SparkListenerTaskGettingResult' THEN json_extract_string(payload, '$."Task Info"."Getting Result Time"')
      WHEN 'SparkListenerTaskEnd' THEN json_extract_string(payload, '$."Task Info"."Finish Time"')
      ELSE json_extract_string(payload, '$.Timestamp') END AS own_ms
  FROM events e LEFT JOIN apps a USING (log_id)
  WHERE e.event_type IN ('SparkListenerApplicationStart','SparkListenerApplicationEnd','SparkListenerJobStart','SparkListenerJobEnd','SparkListenerStageSubmitted','SparkListenerStageCompleted','SparkListenerTaskStart','SparkListenerTaskGettingResult','SparkListenerTaskEnd','SparkListenerBlockManagerAdded','SparkListenerBlockManagerRemoved','SparkListenerExecutorAdded','SparkListenerExecutorRemoved')
),
timed AS (
  SELECT *, CAST(make_timestamp(TRY_CAST(own_ms AS BIGINT) * 1000) AS TIMESTAMPTZ) AS own_time FROM kept
),
routed AS (
  SELECT log_id, seq, event_type, payload, applicationId, applicationName,
    CASE event_type WHEN 'SparkListenerStageCompleted' THEN 'stageCompleted'
      ELSE lower(substr(event_type, 14, 1)) || substr(event_type, 15) END AS label,
    CASE WHEN event_type IN ('SparkListenerStageSubmitted', 'SparkListenerStageCompleted') AND own_time IS NULL
         THEN max(own_time) OVER (PARTITION BY log_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         ELSE own_time END AS time,
    event_type IN ('SparkListenerStageSubmitted', 'SparkListenerStageCompleted') AND own_time IS NULL AS substituted,
    CASE WHEN event_type IN ('SparkListenerTaskStart', 'SparkListenerTaskGettingResult', 'SparkListenerTaskEnd')
           THEN json_extract_string(payload, '$."Task Info".Host')
         WHEN event_type IN ('SparkListenerBlockManagerAdded', 'SparkListenerBlockManagerRemoved')
           THEN json_extract_string(payload, '$."Block Manager ID".Host')
         WHEN event_type = 'SparkListenerExecutorAdded' THEN json_extract_string(payload, '$."Executor Info".Host')
         WHEN event_type = 'SparkListenerExecutorRemoved' THEN ''
         ELSE driver_host END AS hostName,
    CASE WHEN event_type IN ('SparkListenerTaskStart', 'SparkListenerTaskGettingResult', 'SparkListenerTaskEnd')
           THEN json_extract_string(payload, '$."Task Info"."Executor ID"')
         WHEN event_type IN ('SparkListenerBlockManagerAdded', 'SparkListenerBlockManagerRemoved')
           THEN json_extract_string(payload, '$."Block Manager ID"."Executor ID"')
         WHEN event_type IN ('SparkListenerExecutorAdded', 'SparkListenerExecutorRemoved')
           THEN json_extract_string(payload, '$."Executor ID"')
         ELSE 'driver' END AS executorId
  FROM timed
),
docs AS (
  SELECT time AS timestamp, hostName, applicationName, applicationId, executorId, label AS name, seq, payload
  FROM routed
),
ordered AS (
  SELECT applicationId, seq, name,
         max(epoch_ms(timestamp)) OVER (PARTITION BY applicationId ORDER BY seq ROWS UNBOUNDED PRECEDING) AS arrival,
         row_number() OVER (PARTITION BY applicationId ORDER BY seq) AS rn
  FROM docs
),
walk AS (
  SELECT applicationId, seq, rn, name, arrival, 0 AS batch, 0 AS position, arrival AS opened
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.applicationId, o.seq, o.rn, o.name, o.arrival,
         CASE WHEN (w.position + 1 = 1000 OR coalesce(w.arrival > w.opened + 30000, false) OR w.name = 'applicationEnd') THEN w.batch + 1 ELSE w.batch END,
         CASE WHEN (w.position + 1 = 1000 OR coalesce(w.arrival > w.opened + 30000, false) OR w.name = 'applicationEnd') THEN 0 ELSE w.position + 1 END,
         CASE WHEN (w.position + 1 = 1000 OR coalesce(w.arrival > w.opened + 30000, false) OR w.name = 'applicationEnd') THEN o.arrival ELSE w.opened END
  FROM walk w
  JOIN ordered o ON o.applicationId IS NOT DISTINCT FROM w.applicationId AND o.rn = w.rn + 1
)
SELECT applicationId, seq, batch::INTEGER AS batch, position::INTEGER AS position FROM walk
