-- Per-date quarter-hour profile of DFW A14 on Mondays, stored time.
SELECT date, CAST(hour("time") AS INTEGER) AS hour, CAST(minute("time") // 15 * 15 AS INTEGER) AS minute,
       CAST(ceil(avg(wait_time)) AS DOUBLE) AS avg_wait, CAST(ceil(max(wait_time)) AS DOUBLE) AS max_wait
FROM readings
WHERE airport = 'DFW' AND checkpoint = 'A14' AND dayofweek(date) = 1 AND hour("time") BETWEEN 0 AND 23
GROUP BY 1, 2, 3
