-- Timer summaries with durations in microseconds and rates per minute.
WITH counted AS (
  SELECT DISTINCT * FROM metric_updates
  WHERE ts < TIMESTAMPTZ '2026-03-02 06:00:00+00' AND kind = 'timer' 
),
marks AS (SELECT name, ts, 1 AS marks FROM counted WHERE value IS NOT NULL),
started AS (
  SELECT name, min(ts) AS started_at FROM marks GROUP BY name
),
ticks AS (
  SELECT m.name, m.marks, s.started_at,
         (epoch_us(m.ts) - epoch_us(s.started_at)) // 5000000 AS k,
         (epoch_us(TIMESTAMPTZ '2026-03-02 06:00:00+00') - epoch_us(s.started_at)) // 5000000 AS kk
  FROM marks m JOIN started s USING (name)
),
rates AS (
  SELECT name, sum(marks)::BIGINT AS count,
         CASE WHEN epoch_us(TIMESTAMPTZ '2026-03-02 06:00:00+00') > epoch_us(any_value(started_at))
              THEN sum(marks) / ((epoch_us(TIMESTAMPTZ '2026-03-02 06:00:00+00') - epoch_us(any_value(started_at))) / 1e6)
              ELSE 0 END AS mean_rate,
         sum(CASE WHEN k < kk THEN marks / 5.0 * (CASE WHEN k = 0 THEN 1 ELSE 1 - exp(-5 / 60.0) END)
                  * exp(-(kk - 1 - k) * 5 / 60.0) ELSE 0 END) AS m1_rate,
         sum(CASE WHEN k < kk THEN marks / 5.0 * (CASE WHEN k = 0 THEN 1 ELSE 1 - exp(-5 / 300.0) END)
                  * exp(-(kk - 1 - k) * 5 / 300.0) ELSE 0 END) AS m5_rate,
         sum(CASE WHEN k < kk THEN marks / 5.0 * (CASE WHEN k = 0 THEN 1 ELSE 1 - exp(-5 / 900.0) END)
                  * exp(-(kk - 1 - k) * 5 / 900.0) ELSE 0 END) AS m15_rate
  FROM ticks GROUP BY name
),
v AS (
  SELECT name, value / 1e6 AS v,
         row_number() OVER (PARTITION BY name ORDER BY value) - 1 AS i,
         count(*) OVER (PARTITION BY name) AS n
  FROM counted WHERE value IS NOT NULL
),
dist AS (
  SELECT name, min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_pop(v) AS stddev,
         max(v) FILTER (WHERE i = least((n * 500) // 1000, n - 1)) AS p50,
         max(v) FILTER (WHERE i = least((n * 750) // 1000, n - 1)) AS p75,
         max(v) FILTER (WHERE i = least((n * 950) // 1000, n - 1)) AS p95,
         max(v) FILTER (WHERE i = least((n * 980) // 1000, n - 1)) AS p98,
         max(v) FILTER (WHERE i = least((n * 990) // 1000, n - 1)) AS p99,
         max(v) FILTER (WHERE i = least((n * 999) // 1000, n - 1)) AS p999
  FROM v GROUP BY name
)
SELECT name, count, mean_rate * 60 AS mean_rate, m1_rate * 60 AS m1_rate, m5_rate * 60 AS m5_rate,
       m15_rate * 60 AS m15_rate, min * 1000 AS min, max * 1000 AS max, mean * 1000 AS mean,
       stddev * 1000 AS stddev, p50 * 1000 AS p50, p75 * 1000 AS p75, p95 * 1000 AS p95, p98 * 1000 AS p98,
       p99 * 1000 AS p99, p999 * 1000 AS p999
FROM rates JOIN dist USING (name)
