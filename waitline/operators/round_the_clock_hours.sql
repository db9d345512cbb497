-- Schedule rows with a standard or PreCheck window of 23 hours or more.
SELECT * FROM checkpoint_hours
WHERE coalesce(close_time_gen - open_time_gen >= INTERVAL 23 HOUR, false)
   OR coalesce(close_time_prechk - open_time_prechk >= INTERVAL 23 HOUR, false)
