-- Checkpoints with a lane value below 0 or above 120 on the day.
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
  FROM w GROUP BY airport), bad AS (
  SELECT airport, checkpoint, wait_time, wait_time_pre_check, wait_time_clear FROM w
  WHERE is_day AND (coalesce(wait_time < 0 OR wait_time > 120, false)
     OR coalesce(wait_time_pre_check < 0 OR wait_time_pre_check > 120, false)
     OR coalesce(wait_time_clear < 0 OR wait_time_clear > 120, false)))
SELECT 'implausible' AS "check", airport, checkpoint,
       printf('%d rows outside 0..%d (min %d, max %d)', count(*), 120,
              min(least(wait_time, wait_time_pre_check, wait_time_clear)),
              max(greatest(wait_time, wait_time_pre_check, wait_time_clear))) AS detail
FROM bad GROUP BY airport, checkpoint
