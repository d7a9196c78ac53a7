, per_number AS (
    SELECT account_no, bool_or(is_overdue) AS is_overdue FROM report GROUP BY account_no
),
behind AS (
    SELECT s.account_no, s.last_statement_day,
           (SELECT COUNT(*)
            FROM (SELECT CAST(unnest(generate_series(CAST(s.last_statement_day + 1 AS TIMESTAMP),
                                                     TIMESTAMP '{AS_OF} 00:00:00', INTERVAL 1 DAY)) AS DATE) AS day) later
            WHERE isodow(later.day) BETWEEN 1 AND 5) AS weekdays
    FROM last_stmt s
)
SELECT n.account_no, b.last_statement_day,
       CAST(DATE '{AS_OF}' - b.last_statement_day AS INTEGER) AS days_behind,
       CAST(b.weekdays AS BIGINT) AS weekdays_behind,
       n.is_overdue
FROM per_number n JOIN behind b ON b.account_no = n.account_no
WHERE b.weekdays > 1
