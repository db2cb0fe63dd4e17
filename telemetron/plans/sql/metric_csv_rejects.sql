-- CSV metrics-sink lines that cannot become snapshot rows, with the first reason that applies.
WITH headers AS (
  SELECT file_name,
         CASE line WHEN 't,value' THEN 'gauge' WHEN 't,count' THEN 'counter'
                   WHEN 't,count,max,mean,min,stddev,p50,p75,p95,p98,p99,p999' THEN 'histogram'
                   WHEN 't,count,max,mean,min,stddev,p50,p75,p95,p98,p99,p999,mean_rate,m1_rate,m5_rate,m15_rate,rate_unit,duration_unit' THEN 'timer'
                   WHEN 't,count,mean_rate,m1_rate,m5_rate,m15_rate,rate_unit' THEN 'meter' END AS kind,
         line AS header
  FROM metric_csv WHERE line_no = 0
),
lines AS (
  SELECT c.file_name, c.line_no, c.line, h.kind, string_split(c.line, ',') AS f, string_split(h.header, ',') AS hf
  FROM metric_csv c LEFT JOIN headers h USING (file_name)
),
classified AS (
  SELECT *,
    CASE WHEN kind IS NULL THEN 'unknown_header'
         WHEN line_no = 0 THEN NULL
         WHEN len(f) <> len(hf) THEN 'field_count'
         WHEN NOT list_bool_and(list_transform(list_zip(f, hf), lambda p:
              CASE WHEN p[2] IN ('t', 'count') THEN regexp_full_match(p[1], '[+-]?[0-9]+')
                   WHEN p[2] IN ('value', 'rate_unit', 'duration_unit') THEN true
                   ELSE regexp_full_match(p[1], '(NaN|[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)') END))
           THEN 'unparseable' END AS reason
  FROM lines
)
SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL
