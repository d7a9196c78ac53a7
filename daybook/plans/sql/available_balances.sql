SELECT line_id, day, account_id, account_no, balance FROM avail
