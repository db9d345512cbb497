-- EWR, JFK and LGA readings from the stacked table rows: header cells name the columns, the last
-- data row (the footer) is dropped, and free-text waits become minutes.
WITH s AS ({stamp_payload_times}),
v AS (SELECT DISTINCT payload_id, airport, body FROM payloads WHERE airport IN ('EWR', 'JFK', 'LGA')),
rows AS (SELECT payload_id, airport, regexp_extract_all(body, '<tr[^>]*>(.*?)</tr>', 1) AS trs FROM v),
hdr AS (SELECT payload_id, airport,
               list_transform(regexp_extract_all(list_filter(trs, lambda t: contains(t, '<th'))[1],
                                                 '<th[^>]*>(.*?)</th>', 1),
                              lambda h: trim(regexp_replace(h, '\s+', ' ', 'g'))) AS heads,
               list_filter(trs, lambda t: NOT contains(t, '<th')) AS data
        FROM rows),
body_rows AS (SELECT payload_id, airport, heads, data[1:len(data) - 1] AS data FROM hdr),
cells AS (SELECT payload_id, airport, heads,
                 list_transform(regexp_extract_all(d, '<td[^>]*>(.*?)</td>', 1),
                                lambda c: trim(regexp_replace(c, '\s+', ' ', 'g'))) AS c
          FROM body_rows, unnest(data) AS u(d)),
named AS (SELECT payload_id, airport,
                 c[list_position(heads, 'Terminal')] AS terminal,
                 c[list_position(heads, 'Gates')] AS gates,
                 c[list_position(heads, 'General')] AS general,
                 c[list_position(heads, 'TSA Pre✓')] AS pre
          FROM cells),
i AS (SELECT payload_id,
             trim(regexp_replace(CASE WHEN airport = 'EWR' AND gates IS NOT NULL AND gates <> 'All Gates'
                                      THEN terminal || ' ' || gates ELSE terminal END, '\s+', ' ', 'g')) AS checkpoint,
             CASE WHEN lower(general) = 'no wait' THEN 0
                  ELSE TRY_CAST(nullif(regexp_extract(general, '(\d+)', 1), '') AS INTEGER) END AS wait_time,
             CASE WHEN lower(pre) = 'no wait' THEN 0
                  ELSE TRY_CAST(nullif(regexp_extract(pre, '(\d+)', 1), '') AS INTEGER) END AS wait_time_pre_check
      FROM named),
r2 AS (SELECT payload_id, checkpoint, max(wait_time) AS wait_time,
              max(wait_time_pre_check) AS wait_time_pre_check
       FROM i GROUP BY 1, 2)
SELECT s.payload_id, s.airport, r2.checkpoint, s.datetime, s.date, s."time", s.timezone,
       CAST(r2.wait_time AS INTEGER) AS wait_time, CAST(NULL AS INTEGER) AS wait_time_priority,
       CAST(r2.wait_time_pre_check AS INTEGER) AS wait_time_pre_check,
       CAST(NULL AS INTEGER) AS wait_time_clear
FROM r2 JOIN s ON r2.payload_id = s.payload_id
