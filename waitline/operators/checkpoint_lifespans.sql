-- First and last poll, rows and non-NULL lane counts per stored name.
SELECT airport, checkpoint, min(datetime) AS first_seen, max(datetime) AS last_seen,
       count(*) AS rows, count(wait_time) AS n_std, count(wait_time_priority) AS n_priority,
       count(wait_time_pre_check) AS n_pre, count(wait_time_clear) AS n_clear
FROM readings GROUP BY airport, checkpoint
