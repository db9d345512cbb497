-- Distinct standard values per checkpoint and stored date.
SELECT airport, checkpoint, date, count(*) AS rows, count(DISTINCT wait_time) AS n_values,
       min(wait_time) AS min_wait, max(wait_time) AS max_wait,
       CASE WHEN count(DISTINCT wait_time) = 0 THEN 'dead'
            WHEN count(DISTINCT wait_time) = 1 AND count(*) > 1 THEN 'frozen' ELSE 'live' END AS state
FROM readings GROUP BY airport, checkpoint, date
