SELECT account_no, day, erp_balance FROM erp_latest
