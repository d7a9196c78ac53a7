WITH appended AS (
    SELECT run_key, job_name, run_date, run_at, status, owner, log_url, error_message FROM run_log
    UNION ALL
    SELECT '{RUN_AT} - daily_recon_indicator', 'daily_recon_indicator.py', DATE '{AS_OF}',
           TIMESTAMP '{RUN_AT}', 'Script bem sucedido', 'tesouraria.dados@example.org',
           CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
)
SELECT * FROM appended
