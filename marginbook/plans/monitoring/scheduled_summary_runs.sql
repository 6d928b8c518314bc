WITH runs AS (
    SELECT target_date AS run_date, period_days
    FROM calendar, (VALUES (7), (30)) AS lengths(period_days)
    WHERE target_date BETWEEN '2024-07-01' AND '2024-09-20'
        AND if(period_days = 7, isodow(target_date) <= 5, day(target_date) = 1)
),
orgs AS (
    SELECT run_date, period_days, sum(profit_amount) AS total,
        greatest(max(profit_amount), if(count(*) < period_days, 0, NULL)) AS highest,
        least(min(profit_amount), if(count(*) < period_days, 0, NULL)) AS lowest
    FROM runs
    JOIN daily ON target_date <= run_date AND target_date > run_date - period_days
    GROUP BY run_date, period_days, company_id, warehouse_base_id
)
SELECT run_date, period_days, count(total) AS org_count, sum(total) AS total_profit,
    total_profit / (org_count * period_days) AS avg_profit,
    max(highest) AS max_profit, min(lowest) AS min_profit,
    CASE WHEN org_count = 0 THEN 'no_data'
        WHEN total_profit < 15000 * org_count * period_days THEN 'warning'
        ELSE 'success' END AS status
FROM runs
LEFT JOIN orgs USING (run_date, period_days)
GROUP BY run_date, period_days
