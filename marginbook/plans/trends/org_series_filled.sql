SELECT company_id, warehouse_base_id, target_date, coalesce(sales_amount, 0) AS sales_amount,
    coalesce(cost_amount, 0) AS cost_amount, coalesce(profit_amount, 0) AS profit_amount,
    daily.profit_amount IS NULL AS is_filled
FROM (
    SELECT DISTINCT company_id, warehouse_base_id
    FROM daily
    WHERE target_date BETWEEN '2023-09-22' AND '2024-09-20'
)
JOIN calendar ON calendar.target_date BETWEEN '2023-09-22' AND '2024-09-20'
LEFT JOIN daily USING (company_id, warehouse_base_id, target_date)
