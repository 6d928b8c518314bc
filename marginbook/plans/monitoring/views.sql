org_weeks AS (
    SELECT company_id, warehouse_base_id, target_date + age::INT AS check_date,
        sum(profit_amount) AS total,
        if(count(*) = 7, min(profit_amount), least(min(profit_amount), 0)) AS lowest
    FROM daily, range(7) AS ages(age)
    WHERE check_date <= '2024-09-20'
    GROUP BY ALL
),
org_alerts AS (
    SELECT company_id, warehouse_base_id, check_date, total / 7 AS avg_profit, lowest AS min_profit,
        CASE WHEN total < 7 * 5000 THEN 'CRITICAL' WHEN total < 7 * 15000 THEN 'WARNING'
            WHEN lowest < 10000 THEN 'INFO' ELSE 'NORMAL' END AS alert_level
    FROM org_weeks
)
