-- Airports with attempts on one side only: all attempts against successful ones.
WITH a AS (SELECT DISTINCT airport FROM attempts),
     b AS (SELECT DISTINCT airport FROM attempts WHERE success)
SELECT airport, 'only_a' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT airport, 'only_b' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
