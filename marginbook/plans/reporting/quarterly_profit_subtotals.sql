SELECT coalesce(company_id, 0) AS company_id, coalesce(warehouse_base_id, 0) AS warehouse_base_id,
    coalesce(label, 'all') AS target_quarter,
    count(DISTINCT (company_id, warehouse_base_id, target_date)) AS record_count,
    count(DISTINCT target_date) AS day_count,
    sum(sales) AS sales_amount, sum(cost) AS cost_amount, sum(sales - cost) AS profit_amount,
    if(sales_amount > 0, 100 * profit_amount / sales_amount, 0) AS profit_margin
FROM (SELECT *, year(target_date) || '-Q' || quarter(target_date) AS label FROM entries)
GROUP BY CUBE (company_id, warehouse_base_id, label)
HAVING count(*) > 0
