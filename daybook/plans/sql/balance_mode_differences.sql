, by_latest AS (
    SELECT account_no, MAX(last_reconciled_day) AS d, bool_or(is_overdue) AS o FROM report GROUP BY account_no
),
by_as_of AS (
    SELECT account_no, MAX(last_reconciled_day) AS d, bool_or(is_overdue) AS o FROM report_as_of GROUP BY account_no
)
SELECT l.account_no, l.d AS last_reconciled_latest, a.d AS last_reconciled_as_of,
       l.o AS overdue_latest, a.o AS overdue_as_of
FROM by_latest l LEFT JOIN by_as_of a ON a.account_no = l.account_no
WHERE l.d IS DISTINCT FROM a.d OR l.o IS DISTINCT FROM a.o
