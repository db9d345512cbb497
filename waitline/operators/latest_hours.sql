-- Every row of the newest batch per airport and upper-cased checkpoint.
SELECT h.* FROM checkpoint_hours h
JOIN (SELECT airport, upper(checkpoint) AS k, max(entry_timestamp) AS m
      FROM checkpoint_hours GROUP BY 1, 2) g
  ON h.airport = g.airport AND upper(h.checkpoint) = g.k AND h.entry_timestamp IS NOT DISTINCT FROM g.m
