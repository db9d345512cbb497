"""Table-level operators over readings, schedules and logs."""
