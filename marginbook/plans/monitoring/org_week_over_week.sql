WITH weeks AS (
    SELECT company_id, warehouse_base_id, target_date + age::INT AS check_date,
        sum(if(age < 7, profit_amount, 0)) AS now, sum(if(age >= 7, profit_amount, 0)) AS base
    FROM daily, range(14) AS ages(age)
    WHERE check_date <= '2024-09-20'
    GROUP BY ALL
)
SELECT company_id, warehouse_base_id, check_date, now / 7 AS current_avg, base / 7 AS previous_avg,
    100 * (now - base) / nullif(abs(base), 0) AS change_pct,
    CASE WHEN base = 0 THEN 'not_enough_data' WHEN now > base THEN 'improved'
        WHEN 20 * (now - base) < -abs(base) THEN 'worse' ELSE 'flat' END AS verdict
FROM weeks
