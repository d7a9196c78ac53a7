SELECT account_no, day, COUNT(*) AS bank_rows, COUNT(DISTINCT balance) AS distinct_balances,
       MIN(balance) AS min_balance, MAX(balance) AS max_balance
FROM bank
WHERE day BETWEEN DATE '{CUTOFF}' AND DATE '{AS_OF}' AND account_no IS NOT NULL
GROUP BY account_no, day
HAVING COUNT(*) >= 2
