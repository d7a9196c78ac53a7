WITH landed AS (SELECT DISTINCT line_id, account_id, posted_at, description, amount, fetched_at FROM statement_lines)
SELECT * FROM landed
