SELECT as_of, overdue_accounts, total_accounts, overdue_ratio, run_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY as_of ORDER BY run_at DESC, overdue_accounts DESC, total_accounts DESC) AS rn
    FROM kpi_history
) ranked
WHERE rn = 1
