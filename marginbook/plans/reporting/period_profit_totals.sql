SELECT 0::BIGINT AS company_id, 0::BIGINT AS warehouse_base_id,
    '全社' AS company_name, '全倉庫' AS warehouse_name,
    DATE '2024-07-01' AS start_date, DATE '2024-09-30' AS end_date,
    coalesce(sum(sales), 0) AS total_sales, coalesce(sum(cost), 0) AS total_cost,
    total_sales - total_cost AS total_profit,
    if(total_sales > 0, 100 * total_profit / total_sales, 0) AS total_margin
FROM entries
WHERE target_date BETWEEN '2024-07-01' AND '2024-09-30'
