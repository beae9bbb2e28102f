-- One final row per run.
SELECT query_id, database_name, name, state, scheduled_time, completed_time, return_value, error_message FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY state IN ('EXECUTING', 'SCHEDULED'),
         completed_time DESC NULLS LAST, state, return_value NULLS LAST, error_message NULLS LAST) AS rn
  FROM task_runs) WHERE rn = 1
