SELECT account_id, day, net_amount, running_balance FROM running
