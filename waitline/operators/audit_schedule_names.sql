-- Names in only one of readings and schedule, with the other's names that differ in white space only.
WITH r AS (SELECT airport, upper(checkpoint) c, count(*) n, max(datetime) seen FROM readings GROUP BY 1, 2),
s AS (SELECT DISTINCT airport, upper(checkpoint) c FROM checkpoint_hours),
one AS (
  SELECT airport, c, 'readings_only' side, n, seen FROM r
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.airport = r.airport AND s.c = r.c)
  UNION ALL
  SELECT airport, c, 'schedule_only', 0, NULL FROM s
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.airport = s.airport AND r.c = s.c)),
both_sides AS (SELECT airport, c, 'schedule_only' side FROM r UNION ALL SELECT airport, c, 'readings_only' FROM s),
k AS (SELECT airport, side, c, trim(regexp_replace(c, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) plain FROM both_sides)
SELECT one.airport, one.c AS checkpoint, one.side, one.n AS rows, one.seen AS last_seen,
       coalesce(list_sort(list(DISTINCT k.c) FILTER (k.c IS NOT NULL)), []) AS likely
FROM one LEFT JOIN k ON k.airport = one.airport AND k.side = one.side
 AND k.plain = trim(regexp_replace(one.c, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))
GROUP BY 1, 2, 3, 4, 5
