-- Opening hours inferred from the hourly open rate.
WITH p AS (
  SELECT *, timezone(CASE WHEN starts_with(checkpoint, 'BOS') THEN 'America/New_York'
                          ELSE 'America/Los_Angeles' END, timezone('UTC', poll_time)) AS lt
  FROM open_polls WHERE starts_with(checkpoint, 'BOS') OR starts_with(checkpoint, 'LAS')),
r AS (
  SELECT checkpoint, lane, CAST(hour(lt) AS INTEGER) AS hr,
         round(100.0 * count(*) FILTER (WHERE is_open) / count(*), 1) AS pct_open
  FROM p GROUP BY 1, 2, 3)
SELECT checkpoint, lane, min(hr) FILTER (WHERE pct_open >= 50) AS first_open,
       max(hr) FILTER (WHERE pct_open >= 50) AS last_open,
       CASE WHEN count(*) FILTER (WHERE pct_open >= 50) = 0 THEN true
            ELSE max(hr) FILTER (WHERE pct_open >= 50) - min(hr) FILTER (WHERE pct_open >= 50) + 1
                 = count(*) FILTER (WHERE pct_open >= 50) END AS contiguous,
       count(*) FILTER (WHERE pct_open > 5 AND pct_open < 95) AS transition_hours
FROM r GROUP BY 1, 2
