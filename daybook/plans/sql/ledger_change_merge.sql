, final_changes AS (
    SELECT DISTINCT * FROM ledger_changes
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT l.entry_id, l.account_id, l.posted_at, l.direction, l.amount, l.memo, l.entered_at,
       CAST(NULL AS TIMESTAMP) AS changed_at
FROM led l ANTI JOIN final_changes USING (entry_id)
UNION ALL
SELECT l.entry_id, c.account_id, c.posted_at, c.direction, c.amount, l.memo, l.entered_at, c.changed_at
FROM led l JOIN final_changes c ON c.entry_id = l.entry_id AND NOT c.cancelled
