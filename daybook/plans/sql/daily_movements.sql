SELECT account_id, day, net_amount FROM daily
