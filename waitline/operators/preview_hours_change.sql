-- Profile values that differ between the newest opening-hours batches and those before them.
WITH new_profile AS (SELECT * FROM ({build_summary})),
old_profile AS (
  SELECT * FROM (
    WITH checkpoint_hours AS (
      SELECT h.* FROM main.checkpoint_hours h
      JOIN (SELECT airport, upper(checkpoint) k, max(entry_timestamp) m FROM main.checkpoint_hours GROUP BY 1, 2) g
        ON h.airport = g.airport AND upper(h.checkpoint) = g.k AND h.entry_timestamp IS DISTINCT FROM g.m)
    SELECT * FROM ({build_summary}))),
pairs AS (
  SELECT n.airport, n.checkpoint, n.weekday, n.bucket_time, unnest([
    {'f': 'avg_time_std', 'o': o.avg_time_std, 'n': n.avg_time_std},
    {'f': 'max_time_std', 'o': o.max_time_std, 'n': n.max_time_std},
    {'f': 'avg_time_tsa_precheck', 'o': o.avg_time_tsa_precheck, 'n': n.avg_time_tsa_precheck},
    {'f': 'max_time_tsa_precheck', 'o': o.max_time_tsa_precheck, 'n': n.max_time_tsa_precheck},
    {'f': 'avg_time_clear', 'o': o.avg_time_clear, 'n': n.avg_time_clear},
    {'f': 'max_time_clear', 'o': o.max_time_clear, 'n': n.max_time_clear},
    {'f': 'is_active', 'o': CAST(o.is_active AS DOUBLE), 'n': CAST(n.is_active AS DOUBLE)}]) v
  FROM new_profile n JOIN old_profile o ON o.airport = n.airport AND o.checkpoint IS NOT DISTINCT FROM n.checkpoint
   AND o.weekday = n.weekday AND o.bucket_time = n.bucket_time)
SELECT airport, checkpoint, weekday, bucket_time, v.f AS field, v.o AS old_value, v.n AS new_value
FROM pairs WHERE v.o IS DISTINCT FROM v.n
