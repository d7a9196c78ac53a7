, weekdays AS (
    SELECT day FROM window_days WHERE isodow(day) BETWEEN 1 AND 5
),
numbers AS (
    SELECT account_no FROM last_stmt WHERE account_no IS NOT NULL
),
missing AS (
    SELECT n.account_no, w.day FROM numbers n CROSS JOIN weekdays w
    WHERE NOT EXISTS (SELECT 1 FROM bank b WHERE b.account_no = n.account_no AND b.day = w.day)
)
SELECT n.account_no, CAST(COUNT(m.day) AS BIGINT) AS missing_weekdays, MIN(m.day) AS first_missing_day
FROM numbers n LEFT JOIN missing m ON m.account_no = n.account_no
GROUP BY n.account_no
