SELECT account_id, last_day, balance FROM closing
