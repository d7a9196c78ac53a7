SELECT day, account_id, account_no, balance FROM bank
