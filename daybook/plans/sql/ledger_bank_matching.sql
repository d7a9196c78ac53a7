SELECT account_id, day, amount, line_id, entry_id, status FROM pairing
