-- Minutes since the latest start-of-run stamp at 2026-02-25 00:00.
WITH s AS (
  SELECT try_strptime(regexp_extract(value, 'Start Run (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})', 1),
                      '%Y-%m-%d %H:%M:%S') AS t
  FROM run_log WHERE regexp_matches(value, 'Start Run \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
m AS (SELECT max(t) AS last_start FROM s WHERE t <= TIMESTAMP '2026-02-25 00:00:00')
SELECT TIMESTAMP '2026-02-25 00:00:00' AS as_of, last_start,
       CAST(epoch(TIMESTAMP '2026-02-25 00:00:00') - epoch(last_start) AS DOUBLE) / 60.0 AS minutes_since,
       last_start IS NULL OR (epoch(TIMESTAMP '2026-02-25 00:00:00') - epoch(last_start)) / 60.0 > 20 AS stale
FROM m
