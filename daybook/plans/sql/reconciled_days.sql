SELECT account_no, day, erp_balance, bank_balance, diff, status FROM reconciled
