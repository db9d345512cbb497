-- IAH readings: lane from the last word of the name, the larger of two estimates.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
      FROM payloads WHERE airport IN ('IAH')),
i AS (
  SELECT payload_id, checkpoint, CASE WHEN w = 'Standard' THEN val END AS wait_time, CASE WHEN w = 'Premier' THEN val END AS wait_time_priority, CASE WHEN w = 'PreCheck' THEN val END AS wait_time_pre_check, CAST(NULL AS INTEGER) AS wait_time_clear
  FROM (SELECT v.payload_id, regexp_extract(trim(x.value->>'$.name'), '(\S+)$', 1) AS w, trim(regexp_replace(trim(x.value->>'$.name'), '\S+$', '')) AS checkpoint,
               CASE WHEN coalesce(lower(trim(x.value->>'$.isOpen')) = 'true', false) AND coalesce(lower(trim(x.value->>'$.isDisplayable')) = 'true', false)
                    THEN round_even(greatest(TRY_CAST(trim(x.value->>'$.waitSeconds') AS DOUBLE), TRY_CAST(trim(x.value->>'$.maxWaitSeconds') AS DOUBLE)) / 60.0, 0) END AS val
        FROM v, json_each(v.b, '$.data.wait_times') x)
  WHERE w IN ('Standard', 'PreCheck', 'Premier')),
r AS (SELECT payload_id, checkpoint, max(wait_time) AS wait_time, max(wait_time_priority) AS wait_time_priority,
             max(wait_time_pre_check) AS wait_time_pre_check, max(wait_time_clear) AS wait_time_clear
      FROM i GROUP BY payload_id, checkpoint)
SELECT s.payload_id, s.airport, r.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r.wait_time AS INTEGER) AS wait_time, CAST(r.wait_time_priority AS INTEGER) AS wait_time_priority,
       CAST(r.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(r.wait_time_clear AS INTEGER) AS wait_time_clear
FROM r JOIN s ON r.payload_id = s.payload_id
