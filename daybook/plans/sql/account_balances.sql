SELECT account_no, last_day, erp_balance FROM acct_bal
