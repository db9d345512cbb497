-- Percent of polls open per checkpoint, lane and local hour.
WITH p AS (
  SELECT *, timezone(CASE WHEN starts_with(checkpoint, 'BOS') THEN 'America/New_York'
                          ELSE 'America/Los_Angeles' END, timezone('UTC', poll_time)) AS lt
  FROM open_polls WHERE starts_with(checkpoint, 'BOS') OR starts_with(checkpoint, 'LAS'))
SELECT checkpoint, lane, CAST(hour(lt) AS INTEGER) AS hr, count(*) AS polls,
       count(*) FILTER (WHERE is_open) AS open_polls,
       round(100.0 * count(*) FILTER (WHERE is_open) / count(*), 1) AS pct_open
FROM p GROUP BY 1, 2, 3
