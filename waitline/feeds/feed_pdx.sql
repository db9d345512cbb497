-- PDX readings: counter names split into side and lane, with per-side closed flags.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
      FROM payloads WHERE airport IN ('PDX')),
i AS (
  SELECT payload_id, CASE WHEN side = 'North' THEN 'Gates DE' ELSE 'Gates BC' END AS checkpoint,
         CASE WHEN lane = 'General' AND NOT closed THEN val END AS wait_time, CAST(NULL AS INTEGER) AS wait_time_priority,
         CASE WHEN lane = 'PreCheck' AND NOT closed THEN val END AS wait_time_pre_check, CAST(NULL AS INTEGER) AS wait_time_clear
  FROM (SELECT v.payload_id,
               regexp_extract(x.value->>'$.CounterName', '^(North|South)(General|PreCheck)$', 1) AS side,
               regexp_extract(x.value->>'$.CounterName', '^(North|South)(General|PreCheck)$', 2) AS lane,
               CASE WHEN regexp_extract(x.value->>'$.CounterName', '^(North|South)(General|PreCheck)$', 1) = 'North'
                    THEN coalesce(lower(trim(v.b->>'$.NorthCheckpointClosed')) = 'true', false)
                    ELSE coalesce(lower(trim(v.b->>'$.SouthCheckpointClosed')) = 'true', false) END AS closed,
               TRY_CAST(nullif(regexp_extract(x.value->>'$.DisplayText', '(\d+)', 1), '') AS INTEGER) AS val
        FROM v, json_each(v.b, '$.WaitTimes') x)
  WHERE side <> ''),
r AS (SELECT payload_id, checkpoint, max(wait_time) AS wait_time, max(wait_time_priority) AS wait_time_priority,
             max(wait_time_pre_check) AS wait_time_pre_check, max(wait_time_clear) AS wait_time_clear
      FROM i GROUP BY payload_id, checkpoint)
SELECT s.payload_id, s.airport, r.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r.wait_time AS INTEGER) AS wait_time, CAST(r.wait_time_priority AS INTEGER) AS wait_time_priority,
       CAST(r.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(r.wait_time_clear AS INTEGER) AS wait_time_clear
FROM r JOIN s ON r.payload_id = s.payload_id
