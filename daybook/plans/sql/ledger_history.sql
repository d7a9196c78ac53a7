, versions AS (
    SELECT entry_id, entered_at AS valid_from, CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS BIGINT) AS change_id,
           FALSE AS cancelled, account_id, posted_at, direction, amount
    FROM led
    UNION ALL
    SELECT c.entry_id, greatest(l.entered_at, c.changed_at), c.changed_at, c.change_id,
           c.cancelled, c.account_id, c.posted_at, c.direction, c.amount
    FROM (SELECT DISTINCT * FROM ledger_changes) c JOIN led l USING (entry_id)
),
last_of_moment AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY entry_id, valid_from ORDER BY changed_at DESC NULLS LAST, change_id DESC NULLS LAST
    ) = 1
)
SELECT v.entry_id, v.valid_from, min(n.valid_from) AS valid_to, v.change_id, v.account_id, v.posted_at, v.direction, v.amount
FROM last_of_moment v LEFT JOIN last_of_moment n ON n.entry_id = v.entry_id AND n.valid_from > v.valid_from
WHERE NOT v.cancelled
GROUP BY ALL
