SELECT target_date, count(DISTINCT org) AS total_records,
    count(DISTINCT company_id) AS unique_companies,
    count(DISTINCT warehouse_base_id) AS unique_warehouses,
    total_records - count(DISTINCT org) FILTER (side = 'sales' AND item_id IS NOT NULL)
        AS null_sales,
    total_records - count(DISTINCT org) FILTER (side = 'cost' AND item_id IS NOT NULL) AS null_costs
FROM (SELECT *, (company_id, warehouse_base_id) AS org FROM entries)
WHERE target_date >= '2024-09-13'
GROUP BY target_date
