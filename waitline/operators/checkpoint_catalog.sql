-- Sorted distinct checkpoints per airport of the profile.
SELECT airport, list_sort(list_distinct(list(checkpoint) FILTER (WHERE checkpoint IS NOT NULL))) AS checkpoints
FROM ({build_summary}) GROUP BY airport
