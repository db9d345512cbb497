-- Spread of rows per UTC hour over the last 24 hours of data.
WITH h AS (
  SELECT date_trunc('hour', datetime) AS hr, count(*) AS n FROM readings
  WHERE datetime >= (SELECT max(datetime) FROM readings) - INTERVAL 24 HOUR
  GROUP BY 1)
SELECT count(*) AS hours, min(n) AS min_rows, max(n) AS max_rows,
       CAST(median(n) AS DOUBLE) AS median_rows FROM h
