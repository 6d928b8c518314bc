WITH first_org AS (
    SELECT company_id, warehouse_base_id, company_name, warehouse_name
    FROM org_names
    ORDER BY company_id, warehouse_base_id
    LIMIT 1
),
scopes AS (
    SELECT * FROM first_org
    UNION ALL
    SELECT company_id, 0, company_name, '全倉庫' FROM first_org
    UNION ALL
    SELECT 0, warehouse_base_id, '全社', warehouse_name FROM first_org
)
SELECT s.company_id, s.warehouse_base_id, c.target_date, company_name, warehouse_name,
    coalesce(sum(sales), 0) AS sales_amount, coalesce(sum(cost), 0) AS cost_amount,
    sales_amount - cost_amount AS profit_amount,
    if(sales_amount > 0, 100 * profit_amount / sales_amount, 0) AS profit_margin
FROM scopes s
JOIN calendar c ON c.target_date BETWEEN '2024-07-01' AND '2024-09-30'
LEFT JOIN entries e ON e.target_date = c.target_date
    AND s.company_id IN (0, e.company_id) AND s.warehouse_base_id IN (0, e.warehouse_base_id)
GROUP BY 1, 2, 3, 4, 5
