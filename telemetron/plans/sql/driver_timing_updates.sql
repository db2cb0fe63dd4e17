-- Raw timer and histogram updates of driver processes.
SELECT seq, ts, name, kind, value, gauge FROM metric_updates
WHERE kind IN ('timer', 'histogram') AND regexp_matches(name, '\.driver\.')
