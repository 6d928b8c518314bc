SELECT id, sales_daily_report_id, size, quantity, price, i.amount AS old_amount,
    CASE WHEN i.amount > 100000 THEN 100000 WHEN i.amount < 0 THEN 0 ELSE i.amount END AS amount,
    CASE WHEN i.amount > 100000 THEN 'capped'
        WHEN i.amount < 0 THEN 'zeroed' ELSE 'none' END AS repair,
    if(repair = 'none', i.updated_at, TIMESTAMP '2024-09-21 06:00:00') AS updated_at
FROM sales_daily_report_items i
