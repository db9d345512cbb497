-- ATL readings from the checkpoint cards: the last two h1 texts are the terminals, the h2 texts
-- the checkpoints (the last one in the second terminal), one button value per checkpoint, and the
-- last h3 texts say which cards are PreCheck only.  A value count unlike the checkpoint count
-- rejects the payload.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id, body FROM payloads WHERE airport = 'ATL'),
l AS (SELECT payload_id,
             regexp_extract_all(body, '<h1>(.*?)</h1>', 1) AS h1s,
             regexp_extract_all(body, '<h2>(.*?)</h2>', 1) AS h2s,
             regexp_extract_all(body, '<h3>(.*?)</h3>', 1) AS h3s,
             regexp_extract_all(body, '<button><span>(.*?)</span></button>', 1) AS vals
      FROM v),
ok AS (SELECT * FROM l WHERE len(h2s) > 0 AND len(vals) = len(h2s)),
i AS (SELECT payload_id,
             trim(regexp_replace(CASE WHEN k = len(h2s) THEN h1s[len(h1s)] ELSE h1s[len(h1s) - 1] END
                                 || ' ' || h2s[k], '\s+', ' ', 'g')) AS checkpoint,
             TRY_CAST(nullif(regexp_extract(vals[k], '(\d+)', 1), '') AS INTEGER) AS val,
             coalesce(contains(upper(h3s[len(h3s) - len(h2s) + k]), 'PRECHECK ONLY'), false) AS pre_only
      FROM ok, range(1, len(h2s) + 1) AS g(k)),
r2 AS (SELECT payload_id, checkpoint, max(CASE WHEN NOT pre_only THEN val END) AS wait_time,
              max(CASE WHEN pre_only THEN val END) AS wait_time_pre_check
       FROM i GROUP BY 1, 2)
SELECT s.payload_id, s.airport, r2.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r2.wait_time AS INTEGER) AS wait_time, CAST(NULL AS INTEGER) AS wait_time_priority,
       CAST(r2.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(NULL AS INTEGER) AS wait_time_clear
FROM r2 JOIN s ON r2.payload_id = s.payload_id
