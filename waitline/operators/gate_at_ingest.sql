-- Stale overnight values nulled for the scoped checkpoints and lanes.
SELECT airport, checkpoint, datetime, date, "time", timezone, holiday_travel,
       CASE WHEN (airport IN ('DCA', 'MCO', 'MIA', 'PDX') AND NOT open_std)
              OR (airport = 'IAH' AND checkpoint = 'IAH Terminal A South' AND NOT open_std)
              OR (airport = 'MSP' AND checkpoint IN ('T2 Checkpoint 1', 'T2 Checkpoint 2') AND NOT open_std)
              OR (airport = 'PHL' AND checkpoint IN ('Terminal A-East', 'Terminal F') AND NOT open_std)
            THEN NULL ELSE wait_time END AS wait_time,
       wait_time_priority,
       CASE WHEN (airport = 'DCA' AND NOT open_std)
              OR (airport IN ('MCO', 'MIA') AND NOT open_pre)
              OR (airport = 'MSP' AND checkpoint IN ('T2 Checkpoint 1', 'T2 Checkpoint 2') AND NOT open_std)
              OR (airport = 'PHL' AND checkpoint = 'Terminal A-East' AND NOT open_pre)
              OR (airport = 'PHL' AND checkpoint = 'Terminal A-West 1' AND (NOT open_pre OR NOT has_pre_windows))
            THEN NULL ELSE wait_time_pre_check END AS wait_time_pre_check,
       wait_time_clear
FROM ({reading_gates})
