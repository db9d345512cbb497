-- SLC readings: the airport-wide wait for every open inner checkpoint, PreCheck too when precheck is 1.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
      FROM payloads WHERE airport IN ('SLC')),
i AS (
  SELECT v.payload_id, c.key AS checkpoint,
         CASE WHEN c.value->>'$' = 'Open' THEN round_even(TRY_CAST(trim(v.b->>'$.rightnow') AS DOUBLE), 0) END AS wait_time,
         CAST(NULL AS INTEGER) AS wait_time_priority,
         CASE WHEN c.value->>'$' = 'Open' AND TRY_CAST(trim(v.b->>'$.precheck') AS DOUBLE) = 1
              THEN round_even(TRY_CAST(trim(v.b->>'$.rightnow') AS DOUBLE), 0) END AS wait_time_pre_check,
         CAST(NULL AS INTEGER) AS wait_time_clear
  FROM v, json_each(v.b, '$.precheck_checkpoints') t, json_each(t.value) c),
r AS (SELECT payload_id, checkpoint, max(wait_time) AS wait_time, max(wait_time_priority) AS wait_time_priority,
             max(wait_time_pre_check) AS wait_time_pre_check, max(wait_time_clear) AS wait_time_clear
      FROM i GROUP BY payload_id, checkpoint)
SELECT s.payload_id, s.airport, r.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r.wait_time AS INTEGER) AS wait_time, CAST(r.wait_time_priority AS INTEGER) AS wait_time_priority,
       CAST(r.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(r.wait_time_clear AS INTEGER) AS wait_time_clear
FROM r JOIN s ON r.payload_id = s.payload_id
