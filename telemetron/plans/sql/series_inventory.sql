-- Every (name, kind) series with its identity, volume, null readings and time span.
WITH u AS (SELECT DISTINCT * FROM metric_updates)
SELECT name, kind,
       CASE WHEN length(name) - length(replace(name, '.', '')) >= 2 THEN split_part(name, '.', 1) END AS applicationId,
       CASE WHEN length(name) - length(replace(name, '.', '')) >= 2 THEN split_part(name, '.', 2) END AS executorId,
       CASE WHEN length(name) - length(replace(name, '.', '')) >= 2
            THEN replace(substr(name, length(split_part(name, '.', 1)) + length(split_part(name, '.', 2)) + 3), '.', '_')
            ELSE name END AS metric,
       count(*) AS updates,
       sum(CASE WHEN (kind = 'gauge' AND gauge IS NULL) OR (kind <> 'gauge' AND value IS NULL) THEN 1 ELSE 0 END)::BIGINT
         AS null_readings,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM u GROUP BY name, kind
