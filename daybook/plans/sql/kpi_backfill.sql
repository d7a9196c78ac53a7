-- each_day: overdue_kpi
SELECT as_of, overdue_accounts, total_accounts, overdue_ratio FROM each_day
