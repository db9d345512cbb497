-- Per airport, consecutive distinct poll times more than 20 minutes apart.
WITH t AS (SELECT DISTINCT airport, datetime FROM readings WHERE datetime IS NOT NULL),
p AS (SELECT airport, lag(datetime) OVER (PARTITION BY airport ORDER BY datetime) AS last_seen,
             datetime AS resumed_at FROM t)
SELECT airport, last_seen, resumed_at FROM p
WHERE last_seen IS NOT NULL AND epoch(resumed_at) - epoch(last_seen) > 20 * 60
