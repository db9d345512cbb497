-- Profile buckets within an hour of each request (as_of 2026-02-25 12:00, a Wednesday).
WITH s AS (SELECT *, CAST(split_part(bucket_time, ':', 1) AS INTEGER) * 3600
                     + CAST(split_part(bucket_time, ':', 2) AS INTEGER) * 60
                     + CAST(split_part(bucket_time, ':', 3) AS INTEGER) AS b
           FROM ({build_summary})),
q AS (SELECT row_number() OVER () - 1 AS request_id, airport AS ra, upper(trim(checkpoint)) AS ck,
             coalesce(weekday, 'Wed') AS wd,
             CAST(ceil(coalesce(CASE WHEN regexp_matches(trim("time"), '^\d{1,2}:\d{2}$')
                    AND CAST(split_part(trim("time"), ':', 1) AS INTEGER) <= 24
                    AND CAST(split_part(trim("time"), ':', 2) AS INTEGER) < 60
                  THEN CAST(split_part(trim("time"), ':', 1) AS INTEGER) * 3600
                       + CAST(split_part(trim("time"), ':', 2) AS INTEGER) * 60 END, 43200) / 900.0) * 900 AS BIGINT) AS t
      FROM requests)
SELECT q.request_id, s.airport, s.checkpoint, s.weekday, s.bucket_time, s.avg_time_std, s.max_time_std,
       s.avg_time_tsa_precheck, s.max_time_tsa_precheck, s.avg_time_clear, s.max_time_clear, s.is_active,
       CASE WHEN s.b = q.t THEN 'Central' ELSE 'Other' END AS position,
       printf('%02d:%02d %s', CASE WHEN s.b // 3600 % 12 = 0 THEN 12 ELSE s.b // 3600 % 12 END,
              (s.b % 3600) // 60, CASE WHEN s.b < 43200 THEN 'AM' ELSE 'PM' END) AS label
FROM q JOIN s ON s.airport = q.ra AND s.checkpoint = q.ck AND s.weekday = q.wd AND abs(s.b - q.t) <= 3600
