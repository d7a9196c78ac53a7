SELECT account_no, last_statement_day FROM last_stmt
