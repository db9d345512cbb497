-- NULL and zero rates, mean and median of the standard lane per local hour slot.
WITH r AS (
  SELECT *, timezone(timezone, timezone('UTC', "time")) AS lt FROM readings),
s AS (
  SELECT airport, checkpoint, CAST(hour(lt) * 60 AS INTEGER) AS slot, count(*) AS rows,
         100.0 * (count(*) - count(wait_time)) / count(*) AS null_pct,
         CASE WHEN count(wait_time) > 0
              THEN 100.0 * count(*) FILTER (WHERE wait_time = 0) / count(wait_time) END AS zero_pct,
         avg(wait_time) AS mean_wait, CAST(median(wait_time) AS DOUBLE) AS median_wait
  FROM r GROUP BY 1, 2, 3)
SELECT *, coalesce(zero_pct >= 75 OR median_wait = 0, false) AS closed FROM s
