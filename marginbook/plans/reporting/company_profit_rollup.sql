SELECT coalesce(company_id, 0) AS company_id, company_name,
    count(DISTINCT (company_id, warehouse_base_id, target_date)) AS record_count,
    sum(sales) AS sales_amount, sum(cost) AS cost_amount, sum(sales - cost) AS profit_amount,
    if(sales_amount > 0, 100 * profit_amount / sales_amount, 0) AS profit_margin
FROM entries
JOIN company_names USING (company_id)
WHERE target_date BETWEEN '2024-09-01' AND '2024-09-20'
GROUP BY GROUPING SETS ((company_id, company_name), ())
HAVING count(*) > 0
