-- Daily runs, successes, failures and skips per deployment and task.
WITH runs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY state IN ('EXECUTING', 'SCHEDULED'),
           completed_time DESC NULLS LAST, state, return_value NULLS LAST, error_message NULLS LAST) AS rn
    FROM task_runs) WHERE rn = 1
)
SELECT database_name, name, CAST(scheduled_time AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE state = 'FAILED') AS failed,
       count(*) FILTER (WHERE state = 'SKIPPED') AS skipped,
       arg_max(error_message, (scheduled_time, query_id)) FILTER (WHERE state = 'FAILED') AS last_error
FROM runs GROUP BY 1, 2, 3
