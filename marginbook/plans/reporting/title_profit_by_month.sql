SELECT strftime(target_date, '%Y-%m') AS target_month, warehouse_base_id,
    lower(title_code) AS title_code, count(DISTINCT company_id) AS company_count,
    sum(sales) AS sales_amount, sum(cost) AS cost_amount, sum(sales - cost) AS profit_amount,
    if(sales_amount > 0, 100 * profit_amount / sales_amount, 0) AS profit_margin,
    sum(sales_units)::BIGINT AS sales_quantity, sum(cost_units)::BIGINT AS cost_quantity
FROM entries
WHERE title_code IS NOT NULL
GROUP BY 1, 2, 3
