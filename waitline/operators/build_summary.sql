-- The gated weekday x 15-minute profile over readings and checkpoint_hours.
WITH latest AS (
  SELECT h.* FROM checkpoint_hours h
  JOIN (SELECT airport, upper(checkpoint) k, max(entry_timestamp) m
        FROM checkpoint_hours GROUP BY 1, 2) g
    ON h.airport = g.airport AND upper(h.checkpoint) = g.k
   AND h.entry_timestamp IS NOT DISTINCT FROM g.m
),
sched AS (
  SELECT airport, upper(checkpoint) k,
         arg_min(is_active, (window_seq IS NULL, window_seq)) AS is_active
  FROM latest GROUP BY 1, 2
),
r AS (
  SELECT airport, upper(checkpoint) ck, wait_time, wait_time_pre_check, wait_time_clear,
         timezone(timezone, timezone('UTC', "time")) AS lt
  FROM readings
  WHERE date >= (SELECT max(date) FROM readings) - INTERVAL 365 DAY
),
r2 AS (
  SELECT *, strftime(lt, '%a') wd,
         extract(hour FROM lt) * 3600 + extract(minute FROM lt) * 60 + extract(second FROM lt) sec
  FROM r
),
g AS (
  SELECT r2.*, s.k IS NOT NULL has_s, coalesce(s.is_active, true) act,
    (NOT EXISTS (SELECT 1 FROM latest l WHERE l.airport = r2.airport AND upper(l.checkpoint) = r2.ck
        AND l.open_time_gen IS NOT NULL AND l.close_time_gen IS NOT NULL)
     OR EXISTS (SELECT 1 FROM latest l WHERE l.airport = r2.airport AND upper(l.checkpoint) = r2.ck
        AND l.open_time_gen IS NOT NULL AND l.close_time_gen IS NOT NULL
        AND (l.day_of_week IS NULL OR l.day_of_week = r2.wd)
        AND CASE WHEN CAST(l.close_time_gen AS DATE) > CAST(l.open_time_gen AS DATE)
             THEN r2.sec >= epoch(CAST(l.open_time_gen AS TIME)) OR r2.sec <= epoch(CAST(l.close_time_gen AS TIME))
             ELSE r2.sec >= epoch(CAST(l.open_time_gen AS TIME)) AND r2.sec <= epoch(CAST(l.close_time_gen AS TIME)) END)) o_std,
    (NOT EXISTS (SELECT 1 FROM latest l WHERE l.airport = r2.airport AND upper(l.checkpoint) = r2.ck
        AND l.open_time_prechk IS NOT NULL AND l.close_time_prechk IS NOT NULL)
     OR EXISTS (SELECT 1 FROM latest l WHERE l.airport = r2.airport AND upper(l.checkpoint) = r2.ck
        AND l.open_time_prechk IS NOT NULL AND l.close_time_prechk IS NOT NULL
        AND (l.day_of_week IS NULL OR l.day_of_week = r2.wd)
        AND CASE WHEN CAST(l.close_time_prechk AS DATE) > CAST(l.open_time_prechk AS DATE)
             THEN r2.sec >= epoch(CAST(l.open_time_prechk AS TIME)) OR r2.sec <= epoch(CAST(l.close_time_prechk AS TIME))
             ELSE r2.sec >= epoch(CAST(l.open_time_prechk AS TIME)) AND r2.sec <= epoch(CAST(l.close_time_prechk AS TIME)) END)) o_pre,
    (NOT EXISTS (SELECT 1 FROM latest l WHERE l.airport = r2.airport AND upper(l.checkpoint) = r2.ck
        AND l.open_time_clear IS NOT NULL AND l.close_time_clear IS NOT NULL)
     OR EXISTS (SELECT 1 FROM latest l WHERE l.airport = r2.airport AND upper(l.checkpoint) = r2.ck
        AND l.open_time_clear IS NOT NULL AND l.close_time_clear IS NOT NULL
        AND (l.day_of_week IS NULL OR l.day_of_week = r2.wd)
        AND CASE WHEN CAST(l.close_time_clear AS DATE) > CAST(l.open_time_clear AS DATE)
             THEN r2.sec >= epoch(CAST(l.open_time_clear AS TIME)) OR r2.sec <= epoch(CAST(l.close_time_clear AS TIME))
             ELSE r2.sec >= epoch(CAST(l.open_time_clear AS TIME)) AND r2.sec <= epoch(CAST(l.close_time_clear AS TIME)) END)) o_clear
  FROM r2 LEFT JOIN sched s ON s.airport = r2.airport AND s.k = r2.ck
),
v AS (
  SELECT airport, ck, wd, CAST((CAST(ceil(sec / 900.0) AS BIGINT) * 900) % 86400 AS BIGINT) b, act,
         CASE WHEN o_std AND act THEN wait_time END s,
         CASE WHEN o_pre AND act THEN wait_time_pre_check END p,
         CASE WHEN o_clear AND act THEN wait_time_clear END c
  FROM g
)
SELECT airport, ck AS checkpoint, wd AS weekday,
       printf('%02d:%02d:%02d', b // 3600, (b % 3600) // 60, b % 60) AS bucket_time,
       CAST(ceil(avg(s)) AS DOUBLE) avg_time_std, CAST(max(s) AS DOUBLE) max_time_std,
       CAST(ceil(avg(p)) AS DOUBLE) avg_time_tsa_precheck, CAST(max(p) AS DOUBLE) max_time_tsa_precheck,
       CAST(ceil(avg(c)) AS DOUBLE) avg_time_clear, CAST(max(c) AS DOUBLE) max_time_clear,
       bool_or(act) AS is_active
FROM v GROUP BY airport, ck, wd, b
