-- Flatten and detection runs of the hour up to the latest scheduled time.
SELECT name, state, scheduled_time, return_value FROM task_runs
WHERE scheduled_time >= (SELECT max(scheduled_time) FROM task_runs) - INTERVAL 1 HOUR
  AND name IN ('TASK_FLATTEN_TICKS', 'TASK_DETECT_SPREADS')
