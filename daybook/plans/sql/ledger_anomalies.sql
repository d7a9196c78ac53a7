, flagged AS (
    SELECT l.entry_id, l.account_id,
           NOT EXISTS (SELECT 1 FROM acct a WHERE a.account_id = l.account_id) AS unknown_account,
           l.posted_at IS NULL AS undated,
           COALESCE(CAST(l.posted_at AS DATE) > DATE '{AS_OF}', false) AS after_as_of,
           l.direction IS NULL AS null_direction,
           l.amount IS NULL AS null_amount
    FROM led l
)
SELECT * FROM flagged
WHERE unknown_account OR undated OR after_as_of OR null_direction OR null_amount
