-- One-row activity report over all readings.
SELECT min(datetime) AS earliest, max(datetime) AS latest, count(*) AS rows,
       count(DISTINCT datetime) AS polls, count(DISTINCT airport) AS airports
FROM readings
