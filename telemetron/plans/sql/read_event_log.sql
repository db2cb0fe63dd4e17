-- Every readable listener event with its log, position, type and JSON.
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
)
SELECT log_id, seq, event_type, payload FROM events
