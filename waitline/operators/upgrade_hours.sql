-- Legacy schedule rows brought to the current schema.
SELECT airport, timezone, checkpoint, coalesce(window_seq, 1) AS window_seq, day_of_week,
       open_time_gen, close_time_gen, open_time_prechk, close_time_prechk, open_time_clear,
       close_time_clear,
       coalesce(entry_timestamp, CAST(CAST(coalesce(open_time_gen, close_time_gen, open_time_prechk,
                close_time_prechk, open_time_clear, close_time_clear) AS DATE) AS TIMESTAMP)) AS entry_timestamp,
       coalesce(is_active, true) AS is_active
FROM checkpoint_hours
