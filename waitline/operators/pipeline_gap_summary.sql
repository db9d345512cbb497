-- Outages of the whole poller (over 30 minutes) per New York date, split at local midnight.
WITH t AS (SELECT DISTINCT date_trunc('minute', datetime) m FROM readings WHERE datetime IS NOT NULL),
p AS (SELECT lag(m) OVER (ORDER BY m) a, m b FROM t),
g AS (SELECT a, b FROM p WHERE b - a > INTERVAL 30 MINUTE),
d AS (SELECT a, b, CAST(unnest(generate_series(
        date_trunc('day', timezone('America/New_York', timezone('UTC', a))),
        date_trunc('day', timezone('America/New_York', timezone('UTC', b))), INTERVAL 1 DAY)) AS TIMESTAMP) x FROM g),
u AS (SELECT a, b, CAST(x AS DATE) local_date, timezone('UTC', timezone('America/New_York', x)) lo,
        timezone('UTC', timezone('America/New_York', x + INTERVAL 1 DAY)) hi FROM d),
n AS (SELECT local_date, CAST((epoch(least(b, hi)) - epoch(greatest(a, lo))) / 60 AS BIGINT) AS mins FROM u)
SELECT local_date, count(*) gaps, CAST(sum(mins) AS BIGINT) total_minutes, max(mins) worst_minutes
FROM n WHERE mins > 0 GROUP BY 1
