WITH landed AS (SELECT account_id, period, balance FROM monthly_balances)
SELECT * FROM landed
