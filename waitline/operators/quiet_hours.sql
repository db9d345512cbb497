-- Longest circular run of quiet hours per checkpoint and local weekday: hourly means (2 dp)
-- at or below the checkpoint's 25th percentile of hourly means.  Each quiet hour is tried as a
-- start and its run measured hour by hour; the true start of a run always measures longest.
WITH r AS (SELECT airport, checkpoint, timezone(timezone, timezone('UTC', "time")) AS lt, wait_time
           FROM readings),
h AS (SELECT airport, checkpoint, strftime(lt, '%a') AS dow, hour(lt) AS hr,
             round_even(avg(wait_time), 2) AS m
      FROM r GROUP BY 1, 2, 3, 4 HAVING avg(wait_time) IS NOT NULL),
p AS (SELECT airport, checkpoint, quantile_cont(m, 0.25) AS p FROM h GROUP BY 1, 2),
q AS (SELECT h.airport, h.checkpoint, h.dow, h.hr FROM h JOIN p
        ON h.airport = p.airport AND h.checkpoint IS NOT DISTINCT FROM p.checkpoint
      WHERE h.m <= p.p),
steps AS (SELECT s.airport, s.checkpoint, s.dow, s.hr AS start, k.k,
                 EXISTS (SELECT 1 FROM q x WHERE x.airport = s.airport AND x.checkpoint IS NOT DISTINCT FROM s.checkpoint AND x.dow = s.dow AND x.hr = (s.hr + k.k) % 24) AS quiet
          FROM q s, range(1, 24) k(k)),
runs AS (SELECT airport, checkpoint, dow, start,
                coalesce(min(k) FILTER (WHERE NOT quiet), 24) AS len
         FROM steps GROUP BY 1, 2, 3, 4),
best AS (SELECT *, row_number() OVER (PARTITION BY airport, checkpoint, dow ORDER BY len DESC, start) AS rn
         FROM runs),
days AS (SELECT DISTINCT airport, checkpoint, dow FROM h)
SELECT d.airport, d.checkpoint, d.dow, CAST(b.start AS INTEGER) AS quiet_start,
       CAST((b.start + b.len) % 24 AS INTEGER) AS quiet_end
FROM days d LEFT JOIN best b
  ON b.airport = d.airport AND b.checkpoint IS NOT DISTINCT FROM d.checkpoint AND b.dow = d.dow AND b.rn = 1
