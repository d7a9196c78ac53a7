SELECT l.account_id, MAX(CAST(l.posted_at AS DATE)) AS last_day, DATE '{AS_OF}' AS as_of
FROM led l WHERE l.account_id IN (SELECT account_id FROM acct)
GROUP BY l.account_id
