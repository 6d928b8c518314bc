SELECT company_id, warehouse_base_id, target_date, sales_amount AS old_sales,
    coalesce(merged, 0) AS new_sales, cost_amount, new_sales - cost_amount AS new_profit
FROM daily
LEFT JOIN (
    SELECT company_id, warehouse_base_id, target_date, sum(amount) AS merged
    FROM merged_items
    JOIN sales_daily_reports r ON r.id = sales_daily_report_id
    GROUP BY ALL
) USING (company_id, warehouse_base_id, target_date)
WHERE new_sales != old_sales
