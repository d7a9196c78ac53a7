SELECT DATE '{AS_OF}' AS as_of,
       CAST(COUNT(DISTINCT CASE WHEN is_overdue THEN account_no END) AS BIGINT) AS overdue_accounts,
       CAST(COUNT(DISTINCT account_no) AS BIGINT) AS total_accounts,
       CAST(CASE WHEN COUNT(DISTINCT account_no) = 0 THEN 0.0
                 ELSE COUNT(DISTINCT CASE WHEN is_overdue THEN account_no END) / COUNT(DISTINCT account_no) END AS DOUBLE) AS overdue_ratio,
       TIMESTAMP '{RUN_AT}' AS run_at
FROM report
