-- Readings with the default renames applied once.
SELECT airport,
       CASE WHEN airport = 'IAH' AND checkpoint = 'IAH Terminal A' THEN 'IAH Terminal A South'
            WHEN airport = 'DEN' AND checkpoint = 'East Security ' THEN 'East Security'
            ELSE checkpoint END AS checkpoint,
       datetime, date, "time", timezone, holiday_travel, wait_time, wait_time_priority,
       wait_time_pre_check, wait_time_clear
FROM readings
