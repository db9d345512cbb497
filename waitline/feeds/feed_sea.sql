-- SEA readings: a lane gets the checkpoint's number only when exactly one available option names it.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id,
             CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN body END AS b
      FROM payloads WHERE airport IN ('SEA')),
i AS (
  SELECT payload_id, checkpoint, CASE WHEN len(list_filter(opts, lambda o: o.Name = 'General')) = 1 AND list_filter(opts, lambda o: o.Name = 'General')[1].Availability = 'Available' THEN val END AS wait_time, CAST(NULL AS INTEGER) AS wait_time_priority,
         CASE WHEN len(list_filter(opts, lambda o: o.Name = 'Pre')) = 1 AND list_filter(opts, lambda o: o.Name = 'Pre')[1].Availability = 'Available' THEN val END AS wait_time_pre_check, CASE WHEN len(list_filter(opts, lambda o: o.Name = 'Clear')) = 1 AND list_filter(opts, lambda o: o.Name = 'Clear')[1].Availability = 'Available' THEN val END AS wait_time_clear
  FROM (SELECT v.payload_id, trim(regexp_replace(x.value->>'$.Name', '[\s\p{Z}]+', ' ', 'g')) AS checkpoint,
               CASE WHEN coalesce(lower(trim(x.value->>'$.IsOpen')) = 'true', false) AND coalesce(lower(trim(x.value->>'$.IsDataAvailable')) = 'true', false)
                    THEN round_even(TRY_CAST(trim(x.value->>'$.WaitTimeMinutes') AS DOUBLE), 0) END AS val,
               coalesce(from_json(x.value->'$.Options', '[{"Name": "VARCHAR", "Availability": "VARCHAR"}]'), []) AS opts
        FROM v, json_each(v.b) x)),
r AS (SELECT payload_id, checkpoint, max(wait_time) AS wait_time, max(wait_time_priority) AS wait_time_priority,
             max(wait_time_pre_check) AS wait_time_pre_check, max(wait_time_clear) AS wait_time_clear
      FROM i GROUP BY payload_id, checkpoint)
SELECT s.payload_id, s.airport, r.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r.wait_time AS INTEGER) AS wait_time, CAST(r.wait_time_priority AS INTEGER) AS wait_time_priority,
       CAST(r.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(r.wait_time_clear AS INTEGER) AS wait_time_clear
FROM r JOIN s ON r.payload_id = s.payload_id
