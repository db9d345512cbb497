-- DEN readings: visible lanes of each checkpoint, the upper end of each range; a checkpoint with no visible lane still gives a row.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id,
             CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN body END AS b
      FROM payloads WHERE airport IN ('DEN')),
cps AS (SELECT v.payload_id, c.key AS idx, c.value->>'$.title' AS checkpoint, c.value AS cp
        FROM v, json_each(v.b) c),
lanes AS (SELECT cps.payload_id, cps.idx, l.value->>'$.title' AS title, CASE WHEN NOT coalesce(lower(trim(l.value->>'$.closed')) = 'true', false) THEN TRY_CAST(trim(string_split(l.value->>'$.wait_time', '-')[-1]) AS INTEGER) END AS val
          FROM cps, json_each(cps.cp, '$.lanes') l
          WHERE NOT coalesce(lower(trim(l.value->>'$.hide_lane')) = 'true', false)),
i AS (
  SELECT c.payload_id, c.checkpoint,
         max(CASE WHEN l.title = 'Standard' THEN l.val END) AS wait_time, CAST(NULL AS INTEGER) AS wait_time_priority,
         max(CASE WHEN l.title = 'PreCheck' THEN l.val END) AS wait_time_pre_check,
         max(CASE WHEN l.title = 'CLEAR with PreCheck' THEN l.val END) AS wait_time_clear
  FROM cps c LEFT JOIN lanes l ON l.payload_id = c.payload_id AND l.idx = c.idx
  GROUP BY c.payload_id, c.idx, c.checkpoint),
r AS (SELECT payload_id, checkpoint, max(wait_time) AS wait_time, max(wait_time_priority) AS wait_time_priority,
             max(wait_time_pre_check) AS wait_time_pre_check, max(wait_time_clear) AS wait_time_clear
      FROM i GROUP BY payload_id, checkpoint)
SELECT s.payload_id, s.airport, r.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r.wait_time AS INTEGER) AS wait_time, CAST(r.wait_time_priority AS INTEGER) AS wait_time_priority,
       CAST(r.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(r.wait_time_clear AS INTEGER) AS wait_time_clear
FROM r JOIN s ON r.payload_id = s.payload_id
