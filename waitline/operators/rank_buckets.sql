-- Top 24 ungated local Monday buckets of DFW A14 by ceil(mean) standard wait.
WITH r AS (
  SELECT wait_time, timezone(timezone, timezone('UTC', "time")) AS lt FROM readings
  WHERE airport = 'DFW' AND checkpoint = 'A14'),
b AS (
  SELECT CAST(ceil(epoch(CAST(lt AS TIME)) / 900.0) * 900 AS BIGINT) % 86400 AS b,
         CAST(ceil(avg(wait_time)) AS DOUBLE) AS avg_wait, count(*) AS n
  FROM r WHERE strftime(lt, '%a') = 'Mon' GROUP BY 1)
SELECT printf('%02d:%02d:%02d', b // 3600, (b % 3600) // 60, b % 60) AS bucket_time, avg_wait, n
FROM b ORDER BY avg_wait DESC NULLS LAST, b LIMIT 24
