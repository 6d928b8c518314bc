SELECT count(DISTINCT target_date) AS day_count,
    sum(sales) AS sales_amount, sum(cost) AS cost_amount, sum(sales - cost) AS profit_amount,
    if(sales_amount > 0, 100 * profit_amount / sales_amount, 0) AS profit_margin,
    sum(sales_units)::BIGINT AS sales_quantity, sum(cost_units)::BIGINT AS cost_quantity,
    sales_amount / day_count AS avg_sales,
    cost_amount / day_count AS avg_cost,
    profit_amount / day_count AS avg_profit,
    sales_quantity / day_count AS avg_sales_quantity,
    cost_quantity / day_count AS avg_cost_quantity
FROM entries
WHERE title_key = 'shipment'
HAVING count(*) > 0
