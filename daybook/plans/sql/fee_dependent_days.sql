, bank_without_fees AS (
    SELECT day, account_id, account_no, balance FROM avail
    UNION ALL
    SELECT day, account_id, account_no, balance FROM manual
),
reconciled_without_fees AS (
    SELECT COALESCE(e.account_no, b.account_no) AS account_no, COALESCE(e.day, b.day) AS day
    FROM erp_latest e FULL OUTER JOIN bank_without_fees b ON b.account_no = e.account_no AND b.day = e.day
    WHERE COALESCE(e.day, b.day) BETWEEN DATE '{CUTOFF}' AND DATE '{AS_OF}'
      AND COALESCE(b.balance, 0) - COALESCE(e.erp_balance, 0) BETWEEN 0 AND 2
)
SELECT r.account_no, r.day, MAX(r.erp_balance) AS erp_balance
FROM reconciled r
WHERE r.account_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reconciled_without_fees w WHERE w.account_no = r.account_no AND w.day = r.day)
GROUP BY r.account_no, r.day
