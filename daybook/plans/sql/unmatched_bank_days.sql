SELECT b.account_no, b.day, b.account_id, b.balance,
       COALESCE(b.balance, 0) BETWEEN 0 AND 2 AS matched_as_zero
FROM bank b
WHERE b.day BETWEEN DATE '{CUTOFF}' AND DATE '{AS_OF}'
  AND (b.account_no IS NULL
       OR NOT EXISTS (SELECT 1 FROM erp_latest e WHERE e.account_no = b.account_no AND e.day = b.day))
