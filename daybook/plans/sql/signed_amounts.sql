SELECT entry_id, account_id, posted_at, direction, signed_amount FROM signed
