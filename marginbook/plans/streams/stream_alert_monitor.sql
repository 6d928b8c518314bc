WITH days AS (
    SELECT company_id, warehouse_base_id, target_date, sum(sales - cost) AS profit
    FROM counted_postings
    GROUP BY ALL
)
SELECT company_id, warehouse_base_id, target_date + age::INT AS check_date,
    sum(profit) / 7 AS avg_profit,
    if(count(*) = 7, min(profit), least(min(profit), 0)) AS min_profit,
    CASE WHEN sum(profit) < 7 * 5000 THEN 'CRITICAL' WHEN sum(profit) < 7 * 15000 THEN 'WARNING'
        WHEN min_profit < 10000 THEN 'INFO' ELSE 'NORMAL' END AS alert_level
FROM days, range(7) AS ages(age)
WHERE check_date <= '2024-09-20'
GROUP BY 1, 2, 3
