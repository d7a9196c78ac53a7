SELECT l.entry_id, l.account_id, a.account_no, l.posted_at, l.direction, l.amount
FROM led l JOIN acct a ON a.account_id = l.account_id
