-- Two DEN names compared poll by poll.
WITH a AS (SELECT date, "time", wait_time FROM readings WHERE airport = 'DEN' AND checkpoint = 'West Security'),
     b AS (SELECT date, "time", wait_time FROM readings WHERE airport = 'DEN' AND checkpoint = 'Security Checkpoint'),
     j AS (SELECT DISTINCT a."time" FROM a JOIN b ON a.date = b.date AND a."time" = b."time"),
     v AS (SELECT DISTINCT a."time" FROM a JOIN b ON a.date = b.date AND a."time" = b."time"
           AND a.wait_time = b.wait_time)
SELECT (SELECT count(DISTINCT "time") FROM a) AS polls_a, (SELECT count(DISTINCT "time") FROM b) AS polls_b,
       (SELECT count(*) FROM j) AS shared, (SELECT count(*) FROM v) AS same_value,
       (SELECT min("time") FROM a) AS first_a, (SELECT max("time") FROM a) AS last_a,
       (SELECT min("time") FROM b) AS first_b, (SELECT max("time") FROM b) AS last_b
