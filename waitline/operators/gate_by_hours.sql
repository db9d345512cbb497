-- Every reading with its schedule flags.
SELECT airport, checkpoint, datetime, date, "time", timezone, holiday_travel, wait_time,
       wait_time_priority, wait_time_pre_check, wait_time_clear, has_schedule, is_active,
       open_std, open_pre, open_clear
FROM ({reading_gates})
