-- Status of each request and lane, first match wins.
WITH lw AS ({lookup_window}),
summary AS ({build_summary}),
n AS (SELECT row_number() OVER () - 1 AS request_id FROM requests),
per AS (SELECT request_id, count(*) AS rows_, bool_and(NOT coalesce(is_active, true)) AS inactive,
               bool_or(avg_time_std IS NOT NULL) ok_std, bool_or(avg_time_tsa_precheck IS NOT NULL) ok_pre,
               bool_or(avg_time_clear IS NOT NULL) ok_clear, first(airport) a, first(checkpoint) c
        FROM lw GROUP BY 1),
ck AS (SELECT airport, checkpoint, bool_or(avg_time_std IS NOT NULL) h_std,
              bool_or(avg_time_tsa_precheck IS NOT NULL) h_pre, bool_or(avg_time_clear IS NOT NULL) h_clear
       FROM summary GROUP BY 1, 2),
b AS (SELECT n.request_id, per.*, ck.* FROM n LEFT JOIN per USING (request_id)
      LEFT JOIN ck ON ck.airport = per.a AND ck.checkpoint = per.c),
l AS (SELECT request_id, 'std' lane, rows_, inactive, ok_std ok, h_std h FROM b
      UNION ALL SELECT request_id, 'tsa_precheck', rows_, inactive, ok_pre, h_pre FROM b
      UNION ALL SELECT request_id, 'clear', rows_, inactive, ok_clear, h_clear FROM b)
SELECT request_id, lane, CASE WHEN rows_ IS NULL THEN 'no_data' WHEN ok THEN 'ok' WHEN inactive THEN 'inactive'
                              WHEN NOT coalesce(h, false) THEN 'no_lane' ELSE 'closed' END AS status
FROM l
