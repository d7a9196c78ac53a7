SELECT COALESCE(e.account_no, b.account_no) AS account_no, COALESCE(e.day, b.day) AS day,
       e.erp_balance, b.balance AS bank_balance,
       CAST(COALESCE(b.balance, 0) - COALESCE(e.erp_balance, 0) AS DECIMAL(38,2)) AS diff,
       CASE WHEN COALESCE(b.balance, 0) - COALESCE(e.erp_balance, 0) <= 1
            THEN 'Corretamente conciliada com o banco' ELSE 'Conciliações pendentes' END AS status
FROM calendar e FULL OUTER JOIN bank b ON b.account_no = e.account_no AND b.day = e.day
