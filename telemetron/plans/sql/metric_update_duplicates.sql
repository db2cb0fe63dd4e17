-- Sequence numbers delivered more than once, and whether all copies agree.
SELECT seq, count(*) AS copies,
       count(DISTINCT (ts, name, kind, value, gauge)) = 1 AS consistent
FROM metric_updates GROUP BY seq HAVING count(*) > 1
