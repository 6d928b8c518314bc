trend_stats AS (
    SELECT company_id, warehouse_base_id, company_name, warehouse_name, count(*)::INT AS days_count,
        sum(profit_amount) AS total_profit, avg(profit_amount) AS avg_profit,
        max(profit_amount) AS max_profit,
        first(target_date ORDER BY profit_amount DESC, target_date) AS max_date,
        min(profit_amount) AS min_profit,
        first(target_date ORDER BY profit_amount, target_date) AS min_date
    FROM trend_series
    JOIN org_names USING (company_id, warehouse_base_id)
    GROUP BY ALL
)
