SELECT company_id, warehouse_base_id, target_date,
    'Company-' || company_id AS company_name, 'Warehouse-' || warehouse_base_id AS warehouse_name,
    round(sales_amount, -3)::DECIMAL(23, 3) AS sales_amount,
    round(cost_amount, -3)::DECIMAL(23, 3) AS cost_amount
FROM daily
