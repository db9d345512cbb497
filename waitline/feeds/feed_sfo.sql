-- SFO readings from the wide checkpoints table: general and PreCheck text per checkpoint row;
-- an empty checkpoint cell rejects the payload.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id, body FROM payloads WHERE airport = 'SFO'),
t AS (SELECT payload_id,
             regexp_extract(body, '<table class="flysfo-checkpoints-table">.*?<tbody>(.*?)</tbody>', 1) AS tb
      FROM v),
r AS (SELECT payload_id, unnest(regexp_extract_all(tb, '<tr>(.*?)</tr>', 1)) AS tr FROM t),
c AS (SELECT payload_id, regexp_extract_all(tr, '<td>(.*?)</td>', 1) AS cells FROM r),
i AS (SELECT payload_id, trim(regexp_replace(coalesce(cells[1], ''), '\s+', ' ', 'g')) AS checkpoint,
             TRY_CAST(nullif(regexp_extract(cells[2], '(\d+)', 1), '') AS INTEGER) AS wait_time,
             TRY_CAST(nullif(regexp_extract(cells[3], '(\d+)', 1), '') AS INTEGER) AS wait_time_pre_check
      FROM c),
ok AS (SELECT * FROM i WHERE payload_id NOT IN (SELECT payload_id FROM i WHERE checkpoint = '')),
r2 AS (SELECT payload_id, checkpoint, max(wait_time) AS wait_time,
              max(wait_time_pre_check) AS wait_time_pre_check
       FROM ok GROUP BY 1, 2)
SELECT s.payload_id, s.airport, r2.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r2.wait_time AS INTEGER) AS wait_time, CAST(NULL AS INTEGER) AS wait_time_priority,
       CAST(r2.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(NULL AS INTEGER) AS wait_time_clear
FROM r2 JOIN s ON r2.payload_id = s.payload_id
