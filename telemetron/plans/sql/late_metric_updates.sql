-- Updates taken more than a minute before the newest reading delivered earlier.
WITH u AS (SELECT DISTINCT seq, name, ts FROM metric_updates),
s AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM u)
SELECT seq, name, ts, (epoch_us(ahead) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM s WHERE (epoch_us(ahead) - epoch_us(ts)) / 1e6 > 60
