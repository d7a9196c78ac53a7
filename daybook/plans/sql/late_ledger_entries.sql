, late AS (
    SELECT account_id, CAST(posted_at AS DATE) AS posted_day,
           CAST(CAST(entered_at AS DATE) - CAST(posted_at AS DATE) AS INTEGER) AS delay,
           CASE WHEN direction = 1 THEN amount ELSE -amount END AS signed_amount
    FROM led
    WHERE posted_at IS NOT NULL AND CAST(entered_at AS DATE) - CAST(posted_at AS DATE) > 1
)
SELECT account_id, COUNT(*) AS late_entries, MAX(delay) AS max_delay_days,
       CAST(SUM(signed_amount) AS DECIMAL(38,2)) AS late_signed_total,
       MIN(posted_day) AS first_posted_day, MAX(posted_day) AS last_posted_day
FROM late
GROUP BY account_id
