-- Standard values nulled on every row whose key has a value above 120.
WITH p AS (SELECT DISTINCT airport, checkpoint, datetime FROM readings
           WHERE wait_time > 120 AND airport IS NOT NULL AND checkpoint IS NOT NULL AND datetime IS NOT NULL)
SELECT r.airport, r.checkpoint, r.datetime, r.date, r."time", r.timezone, r.holiday_travel,
       CASE WHEN p.airport IS NOT NULL THEN NULL ELSE r.wait_time END AS wait_time,
       r.wait_time_priority, r.wait_time_pre_check, r.wait_time_clear
FROM readings r LEFT JOIN p ON r.airport = p.airport AND r.checkpoint = p.checkpoint AND r.datetime = p.datetime
