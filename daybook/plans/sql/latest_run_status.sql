WITH
rl AS (SELECT DISTINCT * FROM run_log),
per_job AS (
    SELECT job_name, MAX(run_at) AS last_run_at,
           MAX(run_at) FILTER (WHERE status = 'Script bem sucedido') AS last_success_at
    FROM rl GROUP BY job_name
),
ranked AS (
    SELECT job_name, status, error_message,
           row_number() OVER (
               PARTITION BY job_name
               ORDER BY run_at DESC, (status = 'Script mal sucedido') DESC, COALESCE(error_message, '') DESC) AS rn
    FROM rl
)
SELECT j.job_name, j.last_run_at, r.status AS last_status, r.error_message AS last_error, j.last_success_at,
       CAST((SELECT COUNT(*) FROM rl f
             WHERE f.job_name = j.job_name AND f.status = 'Script mal sucedido'
               AND (j.last_success_at IS NULL OR f.run_at > j.last_success_at)) AS BIGINT) AS failures_since_success
FROM per_job j JOIN ranked r ON r.job_name = j.job_name AND r.rn = 1
