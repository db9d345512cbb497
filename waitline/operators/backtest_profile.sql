-- Waits of the last 28 dates against the profile built of everything before.
WITH border AS (SELECT max(date) - INTERVAL 28 DAY AS d FROM readings),
profile AS (
  SELECT * FROM (WITH readings AS (SELECT * FROM main.readings WHERE date <= (SELECT d FROM border))
                 SELECT * FROM ({build_summary}))),
gated AS (SELECT * FROM ({reading_gates})),
waits AS (
  SELECT airport, upper(checkpoint) ck, wd, wait_time,
         CAST((CAST(ceil(sec / 900.0) AS BIGINT) * 900) % 86400 AS BIGINT) b
  FROM gated WHERE date > (SELECT d FROM border) AND wait_time IS NOT NULL AND open_std AND is_active)
SELECT w.airport, count(*) n, count(p.avg_time_std) matched, avg(w.wait_time - p.avg_time_std) mean_error,
       avg(abs(w.wait_time - p.avg_time_std)) mean_abs_error,
       100.0 * count(*) FILTER (p.avg_time_std IS NOT NULL AND w.wait_time > p.max_time_std)
         / nullif(count(p.avg_time_std), 0) pct_above_max
FROM waits w LEFT JOIN profile p ON p.airport = w.airport AND p.checkpoint IS NOT DISTINCT FROM w.ck
 AND p.weekday = w.wd AND p.bucket_time = printf('%02d:%02d:%02d', w.b // 3600, (w.b % 3600) // 60, w.b % 60)
GROUP BY 1
