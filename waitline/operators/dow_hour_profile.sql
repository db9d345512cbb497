-- Variance profile per checkpoint, local weekday and hour over 42 days.
WITH r AS (
  SELECT *, timezone(timezone, timezone('UTC', "time")) AS lt FROM readings
  WHERE date >= (SELECT max(date) FROM readings) - INTERVAL 42 DAY)
SELECT airport, checkpoint, strftime(lt, '%a') AS dow, CAST(hour(lt) AS INTEGER) AS hr,
       count(*) AS rows,
       count(DISTINCT wait_time) + max(CASE WHEN wait_time IS NULL THEN 1 ELSE 0 END) AS n_distinct,
       round_even(avg(wait_time), 1) AS mean_wait, round_even(stddev_samp(wait_time), 2) AS sd_wait,
       min(wait_time) AS min_wait, max(wait_time) AS max_wait,
       count(*) - count(wait_time) AS n_null,
       CASE WHEN count(wait_time) > 0
            THEN round_even(100.0 * count(*) FILTER (WHERE wait_time = 5) / count(wait_time), 1) END AS pct_floor
FROM r GROUP BY 1, 2, 3, 4
