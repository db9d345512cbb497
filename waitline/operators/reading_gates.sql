-- Per-reading schedule flags under the latest batch (shared by the gate
-- queries): has_schedule, is_active, open flags per lane, and whether the
-- PreCheck lane has any window.
WITH latest AS (
  SELECT h.* FROM checkpoint_hours h
  JOIN (SELECT airport, upper(checkpoint) k, max(entry_timestamp) m FROM checkpoint_hours GROUP BY 1, 2) g
    ON h.airport = g.airport AND upper(h.checkpoint) = g.k AND h.entry_timestamp IS NOT DISTINCT FROM g.m),
sched AS (
  SELECT airport, upper(checkpoint) k, arg_min(is_active, (window_seq IS NULL, window_seq)) AS act
  FROM latest GROUP BY 1, 2),
win AS (
  SELECT airport, upper(checkpoint) k, 'gen' lane, day_of_week dow, open_time_gen o, close_time_gen c FROM latest
   WHERE open_time_gen IS NOT NULL AND close_time_gen IS NOT NULL
  UNION ALL
  SELECT airport, upper(checkpoint), 'pre', day_of_week, open_time_prechk, close_time_prechk FROM latest
   WHERE open_time_prechk IS NOT NULL AND close_time_prechk IS NOT NULL
  UNION ALL
  SELECT airport, upper(checkpoint), 'clear', day_of_week, open_time_clear, close_time_clear FROM latest
   WHERE open_time_clear IS NOT NULL AND close_time_clear IS NOT NULL),
r AS (
  SELECT row_number() OVER () AS rid, *, timezone(timezone, timezone('UTC', "time")) AS lt FROM readings),
r2 AS (
  SELECT *, strftime(lt, '%a') wd, hour(lt) * 3600 + minute(lt) * 60 + second(lt) sec FROM r),
hits AS (
  SELECT r2.rid, w.lane,
         bool_or((w.dow IS NULL OR w.dow = r2.wd) AND CASE WHEN CAST(w.c AS DATE) > CAST(w.o AS DATE)
             THEN r2.sec >= epoch(CAST(w.o AS TIME)) OR r2.sec <= epoch(CAST(w.c AS TIME))
             ELSE r2.sec >= epoch(CAST(w.o AS TIME)) AND r2.sec <= epoch(CAST(w.c AS TIME)) END) AS hit
  FROM r2 JOIN win w ON w.airport = r2.airport AND w.k = upper(r2.checkpoint)
  GROUP BY 1, 2)
SELECT r2.*, s.k IS NOT NULL AS has_schedule, coalesce(s.act, true) AS is_active,
       coalesce(hg.hit, true) AS open_std, coalesce(hp.hit, true) AS open_pre,
       coalesce(hc.hit, true) AS open_clear, hp.rid IS NOT NULL AS has_pre_windows
FROM r2
LEFT JOIN sched s ON s.airport = r2.airport AND s.k = upper(r2.checkpoint)
LEFT JOIN hits hg ON hg.rid = r2.rid AND hg.lane = 'gen'
LEFT JOIN hits hp ON hp.rid = r2.rid AND hp.lane = 'pre'
LEFT JOIN hits hc ON hc.rid = r2.rid AND hc.lane = 'clear'
