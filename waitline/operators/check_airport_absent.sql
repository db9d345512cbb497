-- Airports with baseline rows and none on the day before the latest date.
-- The day is the latest stored date minus one; the baseline its 7 dates before.
WITH d AS (SELECT CAST(max(date) - INTERVAL 1 DAY AS DATE) AS day FROM readings),
w AS (
  SELECT r.airport, trim(regexp_replace(r.checkpoint, '[\s\p{Z}]+', ' ', 'g')) AS checkpoint, r.date,
         r.wait_time, r.wait_time_pre_check, r.wait_time_clear, r.date = d.day AS is_day
  FROM readings r, d
  WHERE r.date BETWEEN d.day - 7 AND d.day),
a AS (
  SELECT airport, count(*) FILTER (WHERE NOT is_day) AS base_rows,
         count(DISTINCT date) FILTER (WHERE NOT is_day) AS base_days,
         count(*) FILTER (WHERE is_day) AS day_rows,
         count(wait_time) FILTER (WHERE is_day) AS day_std
  FROM w GROUP BY airport)
SELECT 'airport_absent' AS "check", airport, CAST(NULL AS VARCHAR) AS checkpoint,
       printf('no rows on the day; %d rows on %d baseline days', base_rows, base_days) AS detail
FROM a WHERE base_rows > 0 AND day_rows = 0
