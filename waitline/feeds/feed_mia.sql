-- MIA readings: queue name split into checkpoint and lane, the larger of two estimates.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
      FROM payloads WHERE airport IN ('MIA')),
i AS (
  SELECT payload_id, checkpoint, CASE WHEN lane = 'General' THEN val END AS wait_time, CASE WHEN lane = 'Priority' THEN val END AS wait_time_priority, CASE WHEN lane = 'TSA-Pre' THEN val END AS wait_time_pre_check, CASE WHEN lane = 'Clear' THEN val END AS wait_time_clear
  FROM (SELECT v.payload_id, split_part(x.value->>'$.queueName', ' ', 1) AS checkpoint,
               CASE WHEN strpos(x.value->>'$.queueName', ' ') > 0 THEN substr(x.value->>'$.queueName', strpos(x.value->>'$.queueName', ' ') + 1) END AS lane,
               CASE WHEN x.value->>'$.status' = 'Open'
                    THEN round_even(greatest(TRY_CAST(trim(x.value->>'$.projectedWaitTime') AS DOUBLE) / 60.0,
                                             TRY_CAST(trim(x.value->>'$.projectedMaxWaitMinutes') AS DOUBLE)), 0) END AS val
        FROM v, json_each(v.b, '$.current') x)
  WHERE lane IN ('General', 'Priority', 'TSA-Pre', 'Clear')),
r AS (SELECT payload_id, checkpoint, max(wait_time) AS wait_time, max(wait_time_priority) AS wait_time_priority,
             max(wait_time_pre_check) AS wait_time_pre_check, max(wait_time_clear) AS wait_time_clear
      FROM i GROUP BY payload_id, checkpoint)
SELECT s.payload_id, s.airport, r.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r.wait_time AS INTEGER) AS wait_time, CAST(r.wait_time_priority AS INTEGER) AS wait_time_priority,
       CAST(r.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(r.wait_time_clear AS INTEGER) AS wait_time_clear
FROM r JOIN s ON r.payload_id = s.payload_id
