, hand_kept AS (
    SELECT a.account_id, a.account_no, CAST(m.posted_at AS DATE) AS day, m.balance, m.entered_at
    FROM (SELECT DISTINCT balance_id, account_id, posted_at, balance, entered_by, entered_at FROM manual_balances) m
    JOIN acct a ON a.account_id = m.account_id
    WHERE m.posted_at >= TIMESTAMP '{CUTOFF} 00:00:00' AND a.account_no IS NOT NULL
),
ranked AS (
    SELECT account_id, day, balance,
           row_number() OVER (PARTITION BY account_id, day ORDER BY entered_at DESC, balance DESC) AS rn
    FROM hand_kept
)
SELECT h.account_id, h.account_no, h.day, COUNT(*) AS balance_rows, COUNT(DISTINCT h.balance) AS distinct_balances,
       MIN(h.balance) AS min_balance, MAX(h.balance) AS max_balance,
       (SELECT r.balance FROM ranked r WHERE r.account_id = h.account_id AND r.day = h.day AND r.rn = 1) AS latest_balance
FROM hand_kept h
GROUP BY h.account_id, h.account_no, h.day
HAVING COUNT(DISTINCT h.balance) >= 2
