SELECT account_no, last_statement_day, last_reconciled_day FROM attach
