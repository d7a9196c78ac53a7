SELECT day, account_no, erp_balance FROM calendar
