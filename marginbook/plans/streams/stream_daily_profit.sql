SELECT company_id, warehouse_base_id, target_date, count(*) AS posting_count,
    sum(sales) AS sales_amount, sum(cost) AS cost_amount, sum(sales - cost) AS profit_amount,
    if(sales_amount > 0, 100 * profit_amount / sales_amount, 0) AS profit_margin
FROM counted_postings
GROUP BY company_id, warehouse_base_id, target_date
