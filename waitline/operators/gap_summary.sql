-- Gap count, total and worst minutes per airport.
WITH t AS (SELECT DISTINCT airport, datetime FROM readings WHERE datetime IS NOT NULL),
p AS (SELECT airport, lag(datetime) OVER (PARTITION BY airport ORDER BY datetime) AS s, datetime AS e FROM t),
g AS (SELECT airport, CAST(floor(epoch(e) / 60) - floor(epoch(s) / 60) AS BIGINT) AS m FROM p WHERE s IS NOT NULL)
SELECT airport, count(*) AS gaps, sum(m)::BIGINT AS total_minutes, max(m) AS worst_minutes
FROM g WHERE m > 15 GROUP BY airport
