SELECT company_id, warehouse_base_id, company_name, warehouse_name, data,
    struct_pack(max_profit, min_profit, avg_profit, total_profit, max_date, min_date, days_count)
        AS stats
FROM trend_stats
JOIN (
    SELECT company_id, warehouse_base_id,
        list(struct_pack(target_date, sales_amount, cost_amount, profit_amount)
            ORDER BY target_date) AS data
    FROM trend_series
    GROUP BY ALL
) USING (company_id, warehouse_base_id)
