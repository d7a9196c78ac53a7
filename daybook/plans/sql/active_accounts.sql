SELECT DISTINCT replace(a.account_no, '-', '') AS account_no, a.account_id
FROM led l LEFT JOIN acct a ON a.account_id = l.account_id
WHERE l.posted_at >= TIMESTAMP '2024-01-01 00:00:00'
