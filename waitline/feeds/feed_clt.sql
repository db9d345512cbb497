-- CLT readings: displayable items, lane by attribute flags, values only when open.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
      FROM payloads WHERE airport IN ('CLT')),
shown AS (SELECT v.payload_id, x.value->>'$.name' AS checkpoint,
                 coalesce(lower(trim(x.value->>'$.attributes.preCheck')) = 'true', false) AS pre,
                 coalesce(lower(trim(x.value->>'$.attributes.general')) = 'true', false) AS gen,
                 CASE WHEN coalesce(lower(trim(x.value->>'$.isOpen')) = 'true', false) THEN round_even(TRY_CAST(trim(x.value->>'$.waitSeconds') AS DOUBLE) / 60.0, 0) END AS val
          FROM v, json_each(v.b, '$.data.wait_times') x
          WHERE coalesce(lower(trim(x.value->>'$.isDisplayable')) = 'true', false)),
i AS (
  SELECT payload_id, checkpoint,
         CASE WHEN NOT pre THEN val END AS wait_time, CAST(NULL AS INTEGER) AS wait_time_priority,
         CASE WHEN pre THEN val END AS wait_time_pre_check, CAST(NULL AS INTEGER) AS wait_time_clear
  FROM shown WHERE payload_id NOT IN (SELECT payload_id FROM shown WHERE NOT pre AND NOT gen)),
r AS (SELECT payload_id, checkpoint, max(wait_time) AS wait_time, max(wait_time_priority) AS wait_time_priority,
             max(wait_time_pre_check) AS wait_time_pre_check, max(wait_time_clear) AS wait_time_clear
      FROM i GROUP BY payload_id, checkpoint)
SELECT s.payload_id, s.airport, r.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r.wait_time AS INTEGER) AS wait_time, CAST(r.wait_time_priority AS INTEGER) AS wait_time_priority,
       CAST(r.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(r.wait_time_clear AS INTEGER) AS wait_time_clear
FROM r JOIN s ON r.payload_id = s.payload_id
