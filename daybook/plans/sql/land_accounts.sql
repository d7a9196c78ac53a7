WITH landed AS (SELECT account_id, rtrim(account_no) AS account_no, account_name FROM accounts)
SELECT * FROM landed
