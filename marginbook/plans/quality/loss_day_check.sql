SELECT company_id, warehouse_base_id, target_date, sales_amount, cost_amount,
    (sales_amount < 0)::INT AS negative_sales, (cost_amount < 0)::INT AS negative_costs,
    (profit_amount < 0)::INT AS loss_days
FROM daily
WHERE negative_sales + negative_costs + loss_days > 0
