, late AS (
    SELECT DISTINCT account_no, last_reconciled_day FROM report WHERE is_overdue
),
unpaired AS (
    SELECT a.account_no, p.day, p.amount, p.status
    FROM pairing p JOIN acct a ON a.account_id = p.account_id
    WHERE p.status <> 'matched'
)
SELECT t.account_no, t.last_reconciled_day,
       COUNT(*) FILTER (u.status = 'bank_only') AS bank_only_items,
       CAST(COALESCE(SUM(u.amount) FILTER (u.status = 'bank_only'), 0) AS DECIMAL(38,2)) AS bank_only_total,
       COUNT(*) FILTER (u.status = 'ledger_only') AS ledger_only_items,
       CAST(COALESCE(SUM(u.amount) FILTER (u.status = 'ledger_only'), 0) AS DECIMAL(38,2)) AS ledger_only_total,
       MIN(u.day) AS oldest_open_day
FROM late t
LEFT JOIN unpaired u
  ON u.account_no = t.account_no
 AND (u.day > t.last_reconciled_day OR (t.last_reconciled_day IS NULL AND u.day >= DATE '{CUTOFF}'))
GROUP BY t.account_no, t.last_reconciled_day
