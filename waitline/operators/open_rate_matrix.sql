-- Percent of polls open per checkpoint, lane, local weekday and local hour, as a weekday x hour matrix.
WITH p AS (
  SELECT *, timezone(CASE WHEN starts_with(checkpoint, 'BOS') THEN 'America/New_York'
                          ELSE 'America/Los_Angeles' END, timezone('UTC', poll_time)) AS lt
  FROM open_polls WHERE starts_with(checkpoint, 'BOS') OR starts_with(checkpoint, 'LAS')),
g AS (
  SELECT checkpoint, lane, strftime(lt, '%a') AS dow, hour(lt) AS hr, count(*) AS n,
         count(*) FILTER (WHERE is_open) AS o
  FROM p GROUP BY 1, 2, 3, 4)
SELECT checkpoint, lane, dow,
       max(CASE WHEN hr = 0 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h0,
       max(CASE WHEN hr = 1 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h1,
       max(CASE WHEN hr = 2 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h2,
       max(CASE WHEN hr = 3 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h3,
       max(CASE WHEN hr = 4 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h4,
       max(CASE WHEN hr = 5 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h5,
       max(CASE WHEN hr = 6 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h6,
       max(CASE WHEN hr = 7 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h7,
       max(CASE WHEN hr = 8 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h8,
       max(CASE WHEN hr = 9 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h9,
       max(CASE WHEN hr = 10 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h10,
       max(CASE WHEN hr = 11 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h11,
       max(CASE WHEN hr = 12 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h12,
       max(CASE WHEN hr = 13 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h13,
       max(CASE WHEN hr = 14 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h14,
       max(CASE WHEN hr = 15 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h15,
       max(CASE WHEN hr = 16 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h16,
       max(CASE WHEN hr = 17 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h17,
       max(CASE WHEN hr = 18 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h18,
       max(CASE WHEN hr = 19 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h19,
       max(CASE WHEN hr = 20 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h20,
       max(CASE WHEN hr = 21 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h21,
       max(CASE WHEN hr = 22 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h22,
       max(CASE WHEN hr = 23 THEN round(100.0 * o / n, 0) END)::DOUBLE AS h23
FROM g GROUP BY 1, 2, 3
