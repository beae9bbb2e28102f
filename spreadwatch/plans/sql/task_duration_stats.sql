-- Duration of successful runs per deployment and task, ranks ceil(p * n).
WITH runs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY state IN ('EXECUTING', 'SCHEDULED'),
           completed_time DESC NULLS LAST, state, return_value NULLS LAST, error_message NULLS LAST) AS rn
    FROM task_runs) WHERE rn = 1
), d AS (
  SELECT database_name, name, (epoch_us(completed_time) - epoch_us(scheduled_time)) // 1000 AS ms
  FROM runs WHERE state = 'SUCCEEDED' AND completed_time IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY database_name, name ORDER BY ms) AS r, count(*) OVER (PARTITION BY database_name, name) AS n FROM d
)
SELECT database_name, name, max(n) AS runs, min(ms) AS min_ms,
       max(ms) FILTER (WHERE r = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_ms,
       max(ms) FILTER (WHERE r = CAST(ceil(0.95 * n) AS BIGINT)) AS p95_ms,
       max(ms) AS max_ms
FROM ranked GROUP BY 1, 2
