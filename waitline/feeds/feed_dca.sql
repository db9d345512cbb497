-- DCA readings: the largest number in each checkpoint's wait text, unless disabled.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
      FROM payloads WHERE airport IN ('DCA')),
i AS (
  SELECT v.payload_id, concat_ws(' ', x.value->>'$.location', x.value->>'$.gates') AS checkpoint,
         CASE WHEN NOT coalesce(TRY_CAST(trim(x.value->>'$.isDisabled') AS DOUBLE) = 1 OR lower(trim(x.value->>'$.isDisabled')) = 'true', false) THEN list_max(list_transform(regexp_extract_all(x.value->>'$.waittime', '(\d+)'), lambda d: TRY_CAST(d AS INTEGER))) END AS wait_time,
         CAST(NULL AS INTEGER) AS wait_time_priority,
         CASE WHEN x.value->>'$.pre' IS NOT NULL AND NOT coalesce(TRY_CAST(trim(x.value->>'$.pre_disabled') AS DOUBLE) = 1 OR lower(trim(x.value->>'$.pre_disabled')) = 'true', false)
              THEN list_max(list_transform(regexp_extract_all(x.value->>'$.pre', '(\d+)'), lambda d: TRY_CAST(d AS INTEGER))) END AS wait_time_pre_check,
         CAST(NULL AS INTEGER) AS wait_time_clear
  FROM v, json_each(v.b, '$.response.res') x),
r AS (SELECT payload_id, checkpoint, max(wait_time) AS wait_time, max(wait_time_priority) AS wait_time_priority,
             max(wait_time_pre_check) AS wait_time_pre_check, max(wait_time_clear) AS wait_time_clear
      FROM i GROUP BY payload_id, checkpoint)
SELECT s.payload_id, s.airport, r.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r.wait_time AS INTEGER) AS wait_time, CAST(r.wait_time_priority AS INTEGER) AS wait_time_priority,
       CAST(r.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(r.wait_time_clear AS INTEGER) AS wait_time_clear
FROM r JOIN s ON r.payload_id = s.payload_id
