-- UTC offset applied to each airport's earliest reading per stored date.
WITH f AS (
  SELECT airport, date, arg_min(datetime, datetime) AS first_reading,
         arg_min(timezone, datetime) AS tz
  FROM readings GROUP BY airport, date)
SELECT airport, date, first_reading,
       CAST(epoch(timezone(tz, timezone('UTC', first_reading))) - epoch(first_reading) AS DOUBLE) / 3600.0
         AS offset_hours
FROM f
