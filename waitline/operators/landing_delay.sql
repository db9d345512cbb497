-- Delay from fetch to landing per airport and landing date.
WITH rows_landed AS (
  SELECT l.payload_id, l.request_key, min(l.landed_at) AS came, any_value(p.airport) AS airport, any_value(p.fetched_at) AS fetched_at
  FROM landings l JOIN payloads p USING (payload_id, request_key) GROUP BY ALL),
landed AS (
  SELECT payload_id, airport, min(fetched_at) AS fetched_at,
         CASE WHEN airport <> 'PHL' THEN min(came)
              WHEN count(*) FILTER (WHERE request_key IN ('metrics', 'page')) = 2
              THEN max(came) FILTER (WHERE request_key IN ('metrics', 'page')) END AS came
  FROM rows_landed GROUP BY payload_id, airport),
delays AS (
  SELECT airport, came::DATE AS landed_date, epoch_us(came) / 6e7 - epoch_us(fetched_at) / 6e7 AS m,
         epoch_us(came) - epoch_us(fetched_at) > 3600000000 AS late
  FROM landed WHERE came IS NOT NULL)
SELECT airport, landed_date, count(*) AS payloads, median(m) AS median_minutes, max(m) AS worst_minutes,
       avg(late::INT) AS late_share
FROM delays GROUP BY airport, landed_date
