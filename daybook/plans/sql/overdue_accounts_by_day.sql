, status AS (
    SELECT r.account_no, w.day,
           EXISTS (SELECT 1 FROM reconciled x WHERE x.account_no = r.account_no AND x.day = w.day) AS reconciled
    FROM (SELECT DISTINCT account_no FROM report) r CROSS JOIN window_days w
)
SELECT w.day,
       CAST(COUNT(*) FILTER (WHERE s.reconciled) AS BIGINT) AS reconciled_accounts,
       CAST(COUNT(*) FILTER (WHERE NOT s.reconciled) AS BIGINT) AS open_accounts
FROM window_days w LEFT JOIN status s ON s.day = w.day
GROUP BY w.day
