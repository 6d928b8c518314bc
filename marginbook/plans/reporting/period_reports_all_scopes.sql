WITH sums AS (
    SELECT coalesce(company_id, 0) AS company_id,
        coalesce(warehouse_base_id, 0) AS warehouse_base_id,
        target_date, sum(sales) AS sales, sum(cost) AS cost
    FROM entries
    WHERE target_date BETWEEN '2024-09-01' AND '2024-09-20'
    GROUP BY CUBE (entries.company_id, entries.warehouse_base_id), target_date
)
SELECT company_id, warehouse_base_id, target_date,
    coalesce(sales, 0) AS sales_amount, coalesce(cost, 0) AS cost_amount,
    sales_amount - cost_amount AS profit_amount,
    if(sales_amount > 0, 100 * profit_amount / sales_amount, 0) AS profit_margin,
    sum(profit_amount) OVER (PARTITION BY company_id, warehouse_base_id ORDER BY target_date)
        AS running_profit
FROM (SELECT company_id, warehouse_base_id FROM sums UNION SELECT 0, 0)
JOIN calendar ON calendar.target_date BETWEEN '2024-09-01' AND '2024-09-20'
LEFT JOIN sums USING (company_id, warehouse_base_id, target_date)
