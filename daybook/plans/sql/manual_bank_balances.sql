SELECT balance_id, day, account_id, account_no, balance FROM manual
