-- One row per airport and upper-cased checkpoint of the newest batch: active flag and each lane's windows.
WITH l AS ({latest_hours})
SELECT airport, upper(checkpoint) AS checkpoint,
       arg_min_null(is_active, coalesce(window_seq, 2147483647)) AS is_active,
       coalesce(list(struct_pack(open := open_time_gen, close := close_time_gen, day_of_week := day_of_week)
                     ORDER BY window_seq NULLS FIRST, open_time_gen NULLS FIRST, close_time_gen NULLS FIRST, day_of_week NULLS FIRST)
                FILTER (WHERE open_time_gen IS NOT NULL AND close_time_gen IS NOT NULL), []) AS gen_windows,
       coalesce(list(struct_pack(open := open_time_prechk, close := close_time_prechk, day_of_week := day_of_week)
                     ORDER BY window_seq NULLS FIRST, open_time_prechk NULLS FIRST, close_time_prechk NULLS FIRST, day_of_week NULLS FIRST)
                FILTER (WHERE open_time_prechk IS NOT NULL AND close_time_prechk IS NOT NULL), []) AS prechk_windows,
       coalesce(list(struct_pack(open := open_time_clear, close := close_time_clear, day_of_week := day_of_week)
                     ORDER BY window_seq NULLS FIRST, open_time_clear NULLS FIRST, close_time_clear NULLS FIRST, day_of_week NULLS FIRST)
                FILTER (WHERE open_time_clear IS NOT NULL AND close_time_clear IS NOT NULL), []) AS clear_windows
FROM l GROUP BY 1, 2
