SELECT account_no, COUNT(account_id) AS id_count,
       COUNT(*) FILTER (WHERE account_name IS NULL OR lower(account_name) LIKE '%apl%') AS excluded_names,
       list_sort(list(account_id)) AS account_ids
FROM acct
WHERE account_no IS NOT NULL
GROUP BY account_no
HAVING COUNT(account_id) >= 2
