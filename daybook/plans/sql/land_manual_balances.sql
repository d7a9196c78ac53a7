WITH landed AS (SELECT DISTINCT balance_id, account_id, posted_at, balance, entered_by, entered_at FROM manual_balances)
SELECT * FROM landed
