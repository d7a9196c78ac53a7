SELECT account_no, last_reconciled_day FROM last_rec
