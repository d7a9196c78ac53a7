SELECT line_id, fee_line_id, day, account_id, account_no, balance FROM fee_adj
