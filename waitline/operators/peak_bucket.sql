-- Highest Monday-to-Friday standard average per airport.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY airport ORDER BY avg_time_std DESC NULLS LAST,
           checkpoint ASC NULLS LAST, list_position(['Mon','Tue','Wed','Thu','Fri'], weekday),
           bucket_time) AS rn
  FROM ({build_summary}) WHERE weekday IN ('Mon', 'Tue', 'Wed', 'Thu', 'Fri'))
WHERE rn = 1
