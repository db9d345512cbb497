-- Key groups with more than one row (NULL parts group together).
SELECT airport, checkpoint, datetime, count(*) AS n FROM readings
GROUP BY airport, checkpoint, datetime HAVING count(*) > 1
