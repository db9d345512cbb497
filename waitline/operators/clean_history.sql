-- Uniform names, true local dates, plausible waits, and the lowest waits of each poll.
WITH c AS (
  SELECT airport, upper(trim(regexp_replace(checkpoint, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))) AS checkpoint, datetime,
         CAST(timezone(timezone, timezone('UTC', datetime)) AS DATE) AS date, "time", timezone, holiday_travel,
         CASE WHEN wait_time BETWEEN 0 AND 120 THEN wait_time END AS wait_time, wait_time_priority,
         CASE WHEN wait_time_pre_check BETWEEN 0 AND 120 THEN wait_time_pre_check END AS wait_time_pre_check,
         CASE WHEN wait_time_clear BETWEEN 0 AND 120 THEN wait_time_clear END AS wait_time_clear
  FROM readings)
SELECT * FROM c WHERE checkpoint <> ''
QUALIFY row_number() OVER (PARTITION BY airport, checkpoint, datetime ORDER BY wait_time NULLS LAST,
  wait_time_priority NULLS LAST, wait_time_pre_check NULLS LAST, wait_time_clear NULLS LAST, "time", timezone,
  holiday_travel NULLS LAST) = 1
