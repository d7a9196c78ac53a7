SELECT account_no, account_name, last_reconciled_day, lag_days, lag_label, is_overdue FROM report
