, statuses AS (
    SELECT r.account_no, w.day FROM (SELECT DISTINCT account_no FROM report) r CROSS JOIN window_days w
)
SELECT 'kpi_history' AS table_name, COUNT(*) + 1 AS row_count, CAST(NULL AS BIGINT) AS account_count,
       greatest(MAX(as_of), DATE '{AS_OF}') AS last_day
FROM kpi_history
UNION ALL
SELECT 'account_lag_report', COUNT(*), COUNT(DISTINCT account_no), MAX(last_reconciled_day) FROM report
UNION ALL
SELECT 'daily_reconciliation_status', COUNT(*), COUNT(DISTINCT account_no), MAX(day) FROM statuses
