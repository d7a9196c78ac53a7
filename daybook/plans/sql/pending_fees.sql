SELECT line_id, day, account_id, account_no, fee FROM fees
