, checked AS (
    SELECT m.account_id, m.period, m.balance AS snapshot_balance,
           CAST(COALESCE((SELECT SUM(s.signed_amount) FROM signed s
                          WHERE s.account_id = m.account_id AND s.posted_at IS NOT NULL
                            AND CAST(s.posted_at AS DATE) <= last_day(m.period)), 0) AS DECIMAL(38,2)) AS ledger_balance
    FROM monthly_balances m
    WHERE m.period >= DATE '2024-01-01' AND m.account_id IN (SELECT account_id FROM acct)
)
SELECT account_id, period, snapshot_balance, ledger_balance,
       CAST(snapshot_balance - ledger_balance AS DECIMAL(38,2)) AS difference,
       COALESCE(snapshot_balance - ledger_balance = 0, false) AS matches
FROM checked
