WITH month_rows AS (SELECT * FROM entries WHERE target_date BETWEEN '2024-09-01' AND '2024-09-20'),
paired AS (
    -- The faulty pairing itself: every sales row of an org meets every cost row, whatever its day.
    SELECT company_id, warehouse_base_id, coalesce(s.target_date, c.target_date) AS target_date,
        coalesce(sum(s.sales), 0) AS legacy_sales, coalesce(sum(c.cost), 0) AS legacy_cost
    FROM (SELECT * FROM month_rows WHERE side = 'sales') s
    FULL JOIN (SELECT * FROM month_rows WHERE side = 'cost') c USING (company_id, warehouse_base_id)
    GROUP BY ALL
)
SELECT company_id, warehouse_base_id, target_date, sales_amount, cost_amount,
    legacy_sales, legacy_cost, legacy_sales - legacy_cost - profit_amount AS profit_error
FROM daily
LEFT JOIN paired USING (company_id, warehouse_base_id, target_date)
WHERE target_date BETWEEN '2024-09-01' AND '2024-09-20'
