SELECT company_id, warehouse_base_id, target_date, company_name, warehouse_name,
    sales_amount, cost_amount, profit_amount,
    if(sales_amount > 0, 100 * profit_amount / sales_amount, 0) AS profit_margin
FROM daily
JOIN org_names USING (company_id, warehouse_base_id)
