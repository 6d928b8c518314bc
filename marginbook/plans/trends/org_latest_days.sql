SELECT company_id, warehouse_base_id, target_date,
    row_number() OVER (PARTITION BY company_id, warehouse_base_id ORDER BY target_date)::INT
        AS day_no,
    sales_amount, cost_amount, profit_amount,
    if(sales_amount > 0, 100 * profit_amount / sales_amount, 0) AS profit_margin
FROM (
    SELECT *
    FROM daily
    WHERE target_date <= '2024-09-20'
    QUALIFY rank() OVER (PARTITION BY company_id, warehouse_base_id ORDER BY target_date DESC) <= 10
)
