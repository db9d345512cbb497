-- Readings without NULL or blank names and without MIA 8's frozen period.
SELECT * FROM readings
WHERE NOT coalesce(checkpoint IS NULL, false)
  AND NOT coalesce(trim(checkpoint) = '', false)
  AND NOT coalesce(airport = 'MIA' AND checkpoint = '8' AND datetime >= TIMESTAMP '2025-06-01'
                   AND datetime < TIMESTAMP '2025-06-03', false)
