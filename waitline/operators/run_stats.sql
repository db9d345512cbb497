-- Benchmark runs per host and feed.
SELECT host_label, scraper, count(*) AS cycles, count(*) FILTER (WHERE status = 'success') AS successes,
       round(avg(duration_sec), 1) AS avg_sec, round(min(duration_sec), 1) AS min_sec,
       round(max(duration_sec), 1) AS max_sec, CAST(coalesce(sum(rows_inserted), 0) AS BIGINT) AS rows
FROM runs GROUP BY 1, 2
