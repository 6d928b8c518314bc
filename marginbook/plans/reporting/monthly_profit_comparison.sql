WITH months AS (
    SELECT company_id, date_trunc('month', target_date) AS first_day, sum(sales - cost) AS profit
    FROM entries
    WHERE target_date < '2024-09-01'
    GROUP BY ALL
)
SELECT m.company_id, strftime(m.first_day, '%Y-%m') AS target_month, m.profit AS profit_amount,
    p.profit AS previous_month_profit, y.profit AS previous_year_profit,
    100 * (m.profit - p.profit) / nullif(abs(p.profit), 0) AS month_change_pct,
    100 * (m.profit - y.profit) / nullif(abs(y.profit), 0) AS year_change_pct,
    sum(m.profit) OVER (PARTITION BY m.company_id, year(m.first_day) ORDER BY m.first_day)
        AS year_to_date_profit
FROM months m
LEFT JOIN months p ON p.company_id = m.company_id AND p.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months y ON y.company_id = m.company_id AND y.first_day = m.first_day - INTERVAL 1 YEAR
