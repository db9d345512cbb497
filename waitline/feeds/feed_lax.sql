-- LAX readings from the long wait-time table: checkpoint, boarding type and free-text wait per
-- row; an unknown boarding type rejects the payload.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id, body FROM payloads WHERE airport = 'LAX'),
t AS (SELECT payload_id,
             regexp_extract(body, '<table class="wait-time-table">.*?<tbody>(.*?)</tbody>', 1) AS tb
      FROM v),
r AS (SELECT payload_id, unnest(regexp_extract_all(tb, '<tr>(.*?)</tr>', 1)) AS tr FROM t),
c AS (SELECT payload_id, regexp_extract_all(tr, '<td>(.*?)</td>', 1) AS cells FROM r),
i AS (SELECT payload_id, trim(regexp_replace(cells[1], '\s+', ' ', 'g')) AS checkpoint,
             cells[2] AS kind, cells[3] AS txt FROM c),
bad AS (SELECT DISTINCT payload_id FROM i
        WHERE kind IS NULL OR kind NOT IN ('General Boarding', 'TSA PreCheck')),
x AS (SELECT *, CASE WHEN lower(trim(txt)) = 'no wait' THEN 0
                     ELSE TRY_CAST(nullif(regexp_extract(txt, '(\d+)', 1), '') AS INTEGER) END AS val
      FROM i WHERE payload_id NOT IN (SELECT payload_id FROM bad)),
r2 AS (SELECT payload_id, checkpoint,
              max(CASE WHEN kind = 'General Boarding' THEN val END) AS wait_time,
              max(CASE WHEN kind = 'TSA PreCheck' THEN val END) AS wait_time_pre_check
       FROM x GROUP BY 1, 2)
SELECT s.payload_id, s.airport, r2.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r2.wait_time AS INTEGER) AS wait_time, CAST(NULL AS INTEGER) AS wait_time_priority,
       CAST(r2.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(NULL AS INTEGER) AS wait_time_clear
FROM r2 JOIN s ON r2.payload_id = s.payload_id
