-- DFW readings: checkpoint points (from an array or an object), lane by queue subtype; an unknown subtype rejects the payload.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
      FROM payloads WHERE airport IN ('DFW')),
pts AS (SELECT v.payload_id, split_part(trim(x.value->>'$.name'), ' ', 1) AS checkpoint,
               x.value->>'$.queue.queueSubtype' AS sub,
               CASE WHEN NOT (coalesce(lower(trim(x.value->>'$.isClosed')) = 'true', false) OR coalesce(lower(trim(x.value->>'$.isTemporarilyClosed')) = 'true', false))
                    THEN round_even(TRY_CAST(trim(x.value->>'$.time') AS DOUBLE), 0) END AS val
        FROM v, json_each(v.b, '$.data') x
        WHERE json_type(v.b, '$.data') IN ('ARRAY', 'OBJECT')
          AND x.value->>'$.category' = 'security.checkpoint'),
i AS (
  SELECT payload_id, checkpoint, wait_time, wait_time_priority, wait_time_pre_check, CAST(NULL AS INTEGER) AS wait_time_clear
  FROM (SELECT payload_id, checkpoint, CASE WHEN sub = 'general' THEN val END AS wait_time, CASE WHEN sub = 'priority' THEN val END AS wait_time_priority, CASE WHEN sub = 'tsapre' THEN val END AS wait_time_pre_check FROM pts)
  WHERE payload_id NOT IN (SELECT payload_id FROM pts
                           WHERE sub IS NULL OR sub NOT IN ('general', 'tsapre', 'priority'))),
r AS (SELECT payload_id, checkpoint, max(wait_time) AS wait_time, max(wait_time_priority) AS wait_time_priority,
             max(wait_time_pre_check) AS wait_time_pre_check, max(wait_time_clear) AS wait_time_clear
      FROM i GROUP BY payload_id, checkpoint)
SELECT s.payload_id, s.airport, r.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r.wait_time AS INTEGER) AS wait_time, CAST(r.wait_time_priority AS INTEGER) AS wait_time_priority,
       CAST(r.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(r.wait_time_clear AS INTEGER) AS wait_time_clear
FROM r JOIN s ON r.payload_id = s.payload_id
