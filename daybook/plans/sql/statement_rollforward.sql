, reported AS (
    SELECT account_id, day, max_by(balance, line_id) AS balance
    FROM avail WHERE balance IS NOT NULL GROUP BY account_id, day
),
pairs AS (
    SELECT account_id, day, balance,
           lag(day) OVER (PARTITION BY account_id ORDER BY day) AS previous_day,
           lag(balance) OVER (PARTITION BY account_id ORDER BY day) AS previous_balance
    FROM reported
),
summed AS (
    SELECT p.account_id, p.day, p.previous_day, p.previous_balance,
           CAST(COALESCE((
               SELECT SUM(l.amount) FROM lines l
               WHERE l.account_id = p.account_id
                 AND CAST(l.posted_at AS DATE) > p.previous_day AND CAST(l.posted_at AS DATE) <= p.day
                 AND lower(l.description) NOT LIKE '%saldo dispon%'
                 AND lower(l.description) NOT LIKE '%tarifas pendentes%'), 0) AS DECIMAL(38,2)) AS movements,
           p.balance
    FROM pairs p WHERE p.previous_day IS NOT NULL
)
SELECT account_id, day, previous_day, previous_balance, movements, balance,
       CAST(balance - previous_balance - movements AS DECIMAL(38,2)) AS gap,
       balance - previous_balance - movements = 0 AS complete
FROM summed
