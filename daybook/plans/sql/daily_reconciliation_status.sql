SELECT r.account_no, w.day,
       EXISTS (SELECT 1 FROM reconciled x WHERE x.account_no = r.account_no AND x.day = w.day) AS reconciled
FROM (SELECT DISTINCT account_no FROM report) r CROSS JOIN window_days w
