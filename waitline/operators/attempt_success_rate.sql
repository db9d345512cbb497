-- Cycles, successful cycles and percent per airport.
WITH c AS (SELECT airport, cycle_time, coalesce(bool_or(success), false) AS ok
           FROM attempts GROUP BY 1, 2)
SELECT airport, count(*) AS cycles, count(*) FILTER (WHERE ok) AS successes,
       round(100.0 * count(*) FILTER (WHERE ok) / count(*), 1) AS pct
FROM c GROUP BY airport
