-- The 100 newest readings, newest first; the other columns break ties at the 100th time.
SELECT * FROM readings
ORDER BY datetime DESC NULLS LAST, airport ASC NULLS LAST, checkpoint ASC NULLS LAST, date ASC NULLS LAST, "time" ASC NULLS LAST, timezone ASC NULLS LAST, holiday_travel ASC NULLS LAST, wait_time ASC NULLS LAST, wait_time_priority ASC NULLS LAST, wait_time_pre_check ASC NULLS LAST, wait_time_clear ASC NULLS LAST
LIMIT 100
