-- Non-NULL standard readings in closed scheduled hours over the last 7 dates.
SELECT airport, checkpoint, count(*) AS n, count(DISTINCT wait_time) AS n_values,
       CASE WHEN count(DISTINCT wait_time) = 1 THEN 'stale_feed' ELSE 'schedule_too_narrow' END AS verdict
FROM ({reading_gates})
WHERE date >= (SELECT max(date) FROM readings) - INTERVAL 6 DAY
  AND has_schedule AND NOT open_std AND wait_time IS NOT NULL
GROUP BY airport, checkpoint
