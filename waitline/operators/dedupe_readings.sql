-- One row per null-safe key, lowest standard wait first; ties go to the row first in the
-- remaining columns, NULLs last.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY airport, checkpoint, datetime
                               ORDER BY wait_time ASC NULLS LAST, date ASC NULLS LAST,
                                        "time" ASC NULLS LAST, timezone ASC NULLS LAST,
                                        holiday_travel ASC NULLS LAST,
                                        wait_time_priority ASC NULLS LAST,
                                        wait_time_pre_check ASC NULLS LAST,
                                        wait_time_clear ASC NULLS LAST) AS rn FROM readings)
WHERE rn = 1
