-- Median daily first and last standard reading per checkpoint and weekday.
WITH r AS (
  SELECT airport, checkpoint, date, "time", timezone(timezone, timezone('UTC', "time")) AS lt
  FROM readings WHERE wait_time IS NOT NULL),
d AS (
  SELECT airport, checkpoint, date, arg_min(lt, "time") AS o, arg_max(lt, "time") AS c
  FROM r GROUP BY 1, 2, 3),
s AS (
  SELECT airport, checkpoint, strftime(date, '%a') AS weekday,
         median(epoch(CAST(o AS TIME))) AS o, median(epoch(CAST(c AS TIME))) AS c, count(*) AS days
  FROM d GROUP BY 1, 2, 3)
SELECT airport, checkpoint, weekday,
       printf('%02d:%02d', CAST(floor(o / 1800) * 1800 AS BIGINT) // 3600,
              (CAST(floor(o / 1800) * 1800 AS BIGINT) % 3600) // 60) AS open_time,
       printf('%02d:%02d', CAST(ceil(c / 1800) * 1800 AS BIGINT) // 3600,
              (CAST(ceil(c / 1800) * 1800 AS BIGINT) % 3600) // 60) AS close_time,
       days
FROM s
