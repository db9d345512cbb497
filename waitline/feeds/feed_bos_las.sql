-- BOS and LAS readings: one checkpoint per journey payload, named through the journey lookup.
WITH s AS ({stamp_payload_times}),
k AS (SELECT DISTINCT airport, key, checkpoint FROM feed_keys WHERE zone_id IS NULL),
v AS (SELECT DISTINCT payload_id, airport, request_key,
             CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN body END AS b
      FROM payloads WHERE airport IN ('BOS', 'LAS')),
i AS (SELECT v.payload_id, k.checkpoint,
             CASE WHEN coalesce(lower(trim(v.b->>'$[0].result.data.paths.standard.open')) = 'true', false) THEN round_even(TRY_CAST(trim(v.b->>'$[0].result.data.paths.standard.waitTime.value') AS DOUBLE), 0) END AS wait_time,
             CASE WHEN coalesce(lower(trim(v.b->>'$[0].result.data.paths.precheck.open')) = 'true', false) THEN round_even(TRY_CAST(trim(v.b->>'$[0].result.data.paths.precheck.waitTime.value') AS DOUBLE), 0) END AS wait_time_pre_check
      FROM v JOIN k ON k.airport = v.airport AND k.key = v.request_key
      WHERE json_type(v.b, '$[0].result.data.paths') = 'OBJECT'),
r AS (SELECT payload_id, checkpoint, max(wait_time) AS wait_time, max(wait_time_pre_check) AS wait_time_pre_check
      FROM i GROUP BY payload_id, checkpoint)
SELECT s.payload_id, s.airport, r.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r.wait_time AS INTEGER) AS wait_time, CAST(NULL AS INTEGER) AS wait_time_priority,
       CAST(r.wait_time_pre_check AS INTEGER) AS wait_time_pre_check, CAST(NULL AS INTEGER) AS wait_time_clear
FROM r JOIN s ON r.payload_id = s.payload_id
