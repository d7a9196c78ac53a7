, buckets AS (
    SELECT * FROM (VALUES ('never'), ('below_-1'), ('-1'), ('0'), ('1'), ('over_1')) v(bucket)
),
classified AS (
    SELECT account_no,
           CASE WHEN lag_days IS NULL THEN 'never' WHEN lag_days < -1 THEN 'below_-1'
                WHEN lag_days = -1 THEN '-1' WHEN lag_days = 0 THEN '0'
                WHEN lag_days = 1 THEN '1' ELSE 'over_1' END AS bucket
    FROM report
)
SELECT b.bucket, CAST(COUNT(c.account_no) AS BIGINT) AS report_rows,
       CAST(COUNT(DISTINCT c.account_no) AS BIGINT) AS accounts
FROM buckets b LEFT JOIN classified c ON c.bucket = b.bucket
GROUP BY b.bucket
