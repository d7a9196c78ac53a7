SELECT m.period, replace(a.account_no, '-', '') AS account_no, CAST(SUM(m.balance) AS DECIMAL(38,2)) AS total_balance
FROM monthly_balances m JOIN acct a ON a.account_id = m.account_id
WHERE m.period >= DATE '2024-01-01'
  AND a.account_no IN (
    SELECT replace(k.account_no, '-', '')
    FROM led l JOIN acct k ON k.account_id = l.account_id
    WHERE l.posted_at >= TIMESTAMP '2024-01-01 00:00:00' AND k.account_no IS NOT NULL)
GROUP BY m.period, replace(a.account_no, '-', '')
