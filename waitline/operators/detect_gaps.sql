-- Consecutive distinct poll times of an airport more than 15 minutes apart.
WITH t AS (SELECT DISTINCT airport, datetime FROM readings WHERE datetime IS NOT NULL),
p AS (SELECT airport, lag(datetime) OVER (PARTITION BY airport ORDER BY datetime) AS gap_start,
             datetime AS gap_end FROM t)
SELECT airport, gap_start, gap_end,
       CAST(floor(epoch(gap_end) / 60) - floor(epoch(gap_start) / 60) AS BIGINT) AS gap_minutes
FROM p WHERE gap_start IS NOT NULL
  AND floor(epoch(gap_end) / 60) - floor(epoch(gap_start) / 60) > 15
