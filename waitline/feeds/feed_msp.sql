-- MSP readings from three parallel lists (names, messages, times) aligned by position; lists of
-- unequal length reject the payload.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id, body FROM payloads WHERE airport = 'MSP'),
l AS (SELECT payload_id,
             regexp_extract_all(body, '<div class="security-wait-time__checkpoint-name">(.*?)</div>', 1) AS names,
             regexp_extract_all(body, '<div class="security-wait-time__message">(.*?)</div>', 1) AS messages,
             regexp_extract_all(body, '<div class="security-wait-time__time">(.*?)</div>', 1) AS times
      FROM v),
ok AS (SELECT * FROM l WHERE len(names) > 0 AND len(names) = len(messages) AND len(names) = len(times)),
i AS (SELECT payload_id, trim(regexp_replace(names[k], '\s+', ' ', 'g')) AS checkpoint,
             trim(regexp_replace(messages[k], '\s+', ' ', 'g')) AS message,
             TRY_CAST(nullif(regexp_extract(times[k], '(\d+)', 1), '') AS INTEGER) AS val
      FROM ok, range(1, len(names) + 1) AS g(k)),
x AS (SELECT payload_id, checkpoint,
             CASE WHEN lower(message) = 'all passengers' THEN val END AS wait_time,
             CASE WHEN lower(message) = 'all passengers' AND checkpoint <> 'T2 Checkpoint 1' THEN val
                  WHEN message = 'PreCheck OPEN Only' THEN val END AS wait_time_pre_check
      FROM i),
r2 AS (SELECT payload_id, checkpoint, max(wait_time) AS wait_time,
              max(wait_time_pre_check) AS wait_time_pre_check
       FROM x GROUP BY 1, 2)
SELECT s.payload_id, s.airport, r2.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r2.wait_time AS INTEGER) AS wait_time, CAST(NULL AS INTEGER) AS wait_time_priority,
       CAST(r2.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(NULL AS INTEGER) AS wait_time_clear
FROM r2 JOIN s ON r2.payload_id = s.payload_id
