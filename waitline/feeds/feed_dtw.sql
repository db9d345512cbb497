-- DTW readings: one number per checkpoint, mirrored into PreCheck.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id,
             CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN body END AS b
      FROM payloads WHERE airport IN ('DTW')),
i AS (
  SELECT v.payload_id, x.value->>'$.Name' AS checkpoint, round_even(TRY_CAST(trim(x.value->>'$.WaitTime') AS DOUBLE), 0) AS wait_time,
         CAST(NULL AS INTEGER) AS wait_time_priority, round_even(TRY_CAST(trim(x.value->>'$.WaitTime') AS DOUBLE), 0) AS wait_time_pre_check,
         CAST(NULL AS INTEGER) AS wait_time_clear
  FROM v, json_each(v.b) x),
r AS (SELECT payload_id, checkpoint, max(wait_time) AS wait_time, max(wait_time_priority) AS wait_time_priority,
             max(wait_time_pre_check) AS wait_time_pre_check, max(wait_time_clear) AS wait_time_clear
      FROM i GROUP BY payload_id, checkpoint)
SELECT s.payload_id, s.airport, r.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r.wait_time AS INTEGER) AS wait_time, CAST(r.wait_time_priority AS INTEGER) AS wait_time_priority,
       CAST(r.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(r.wait_time_clear AS INTEGER) AS wait_time_clear
FROM r JOIN s ON r.payload_id = s.payload_id
