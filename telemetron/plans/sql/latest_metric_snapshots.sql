-- The latest CSV snapshot of every metric: greatest timestamp, then greatest line.
WITH snapshots AS (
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
    FROM metric_csv c JOIN headers h USING (file_name)
    WHERE c.line_no > 0 AND h.kind IS NOT NULL
  ),
  valid AS (
    SELECT * FROM lines
    WHERE len(f) = len(hf)
      AND list_bool_and(list_transform(list_zip(f, hf), lambda p:
            CASE WHEN p[2] IN ('t', 'count') THEN regexp_full_match(p[1], '[+-]?[0-9]+')
                 WHEN p[2] IN ('value', 'rate_unit', 'duration_unit') THEN true
                 ELSE regexp_full_match(p[1], '(NaN|[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)') END))
  )
  SELECT to_timestamp(f[list_position(hf, 't')]::BIGINT) AS timestamp,
         regexp_replace(file_name, '\.csv$', '') AS name, kind, line_no,
         CASE WHEN kind = 'gauge' THEN f[2] END AS gauge,
         CASE WHEN list_position(hf, 'count') > 0 THEN f[list_position(hf, 'count')]::BIGINT END AS count,
         CASE WHEN list_position(hf, 'mean_rate') > 0 THEN f[list_position(hf, 'mean_rate')]::DOUBLE END AS mean_rate,
         CASE WHEN list_position(hf, 'm1_rate') > 0 THEN f[list_position(hf, 'm1_rate')]::DOUBLE END AS m1_rate,
         CASE WHEN list_position(hf, 'm5_rate') > 0 THEN f[list_position(hf, 'm5_rate')]::DOUBLE END AS m5_rate,
         CASE WHEN list_position(hf, 'm15_rate') > 0 THEN f[list_position(hf, 'm15_rate')]::DOUBLE END AS m15_rate,
         CASE WHEN list_position(hf, 'min') > 0 THEN f[list_position(hf, 'min')]::DOUBLE END AS min,
         CASE WHEN list_position(hf, 'max') > 0 THEN f[list_position(hf, 'max')]::DOUBLE END AS max,
         CASE WHEN list_position(hf, 'mean') > 0 THEN f[list_position(hf, 'mean')]::DOUBLE END AS mean,
         CASE WHEN list_position(hf, 'stddev') > 0 THEN f[list_position(hf, 'stddev')]::DOUBLE END AS stddev,
         CASE WHEN list_position(hf, 'p50') > 0 THEN f[list_position(hf, 'p50')]::DOUBLE END AS p50,
         CASE WHEN list_position(hf, 'p75') > 0 THEN f[list_position(hf, 'p75')]::DOUBLE END AS p75,
         CASE WHEN list_position(hf, 'p95') > 0 THEN f[list_position(hf, 'p95')]::DOUBLE END AS p95,
         CASE WHEN list_position(hf, 'p98') > 0 THEN f[list_position(hf, 'p98')]::DOUBLE END AS p98,
         CASE WHEN list_position(hf, 'p99') > 0 THEN f[list_position(hf, 'p99')]::DOUBLE END AS p99,
         CASE WHEN list_position(hf, 'p999') > 0 THEN f[list_position(hf, 'p999')]::DOUBLE END AS p999
  FROM valid
)
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY timestamp DESC, line_no DESC) AS r FROM snapshots
) WHERE r = 1
