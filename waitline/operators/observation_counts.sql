-- Rows per airport and stored date over the last 2 dates.
SELECT airport, date, count(*) AS n
FROM readings
WHERE date >= (SELECT max(date) FROM readings) - INTERVAL 1 DAY
GROUP BY airport, date
