-- Reading stamps per payload id: UTC instant, minute, the airport's IANA zone and local date.
WITH z(airport, tz) AS (VALUES
  ('ATL', 'America/New_York'), ('BOS', 'America/New_York'), ('CLT', 'America/New_York'),
  ('DCA', 'America/New_York'), ('EWR', 'America/New_York'), ('JFK', 'America/New_York'),
  ('LGA', 'America/New_York'), ('MCO', 'America/New_York'), ('MIA', 'America/New_York'),
  ('PHL', 'America/New_York'),
  ('DTW', 'America/Detroit'),
  ('DFW', 'America/Chicago'), ('IAH', 'America/Chicago'), ('MSP', 'America/Chicago'),
  ('DEN', 'America/Denver'), ('SLC', 'America/Denver'),
  ('PHX', 'America/Phoenix'),
  ('LAS', 'America/Los_Angeles'), ('LAX', 'America/Los_Angeles'), ('PDX', 'America/Los_Angeles'),
  ('SEA', 'America/Los_Angeles'), ('SFO', 'America/Los_Angeles')),
p AS (SELECT payload_id, min(airport) AS airport, min(fetched_at) AS fetched_at
      FROM payloads GROUP BY payload_id)
SELECT p.payload_id, p.airport, p.fetched_at AS datetime, date_trunc('minute', p.fetched_at) AS "time",
       z.tz AS timezone,
       CASE WHEN z.tz IS NOT NULL THEN CAST(timezone(z.tz, timezone('UTC', p.fetched_at)) AS DATE) END AS date
FROM p LEFT JOIN z ON p.airport = z.airport
