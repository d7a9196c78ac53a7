, status AS (
    SELECT r.account_no, w.day,
           EXISTS (SELECT 1 FROM reconciled x WHERE x.account_no = r.account_no AND x.day = w.day) AS reconciled
    FROM (SELECT DISTINCT account_no FROM report) r CROSS JOIN window_days w
),
numbered AS (
    SELECT account_no, day,
           (day - DATE '{CUTOFF}') - row_number() OVER (PARTITION BY account_no ORDER BY day) AS run
    FROM status WHERE NOT reconciled
),
runs AS (
    SELECT account_no, run, COUNT(*) AS length, MAX(day) AS last_day FROM numbered GROUP BY account_no, run
)
SELECT s.account_no,
       CAST(COALESCE(SUM(r.length), 0) AS BIGINT) AS open_days,
       CAST(COALESCE(MAX(r.length), 0) AS BIGINT) AS longest_open_streak,
       CAST(COALESCE(MAX(CASE WHEN r.last_day = DATE '{AS_OF}' THEN r.length END), 0) AS BIGINT) AS current_open_streak
FROM (SELECT DISTINCT account_no FROM status) s LEFT JOIN runs r ON r.account_no = s.account_no
GROUP BY s.account_no
