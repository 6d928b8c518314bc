SELECT company_id, warehouse_base_id, company_name, warehouse_name,
    count(*) FILTER (side = 'sales') AS sales_reports,
    count(*) FILTER (side = 'cost') AS cost_reports,
    count(DISTINCT target_date) AS active_days,
    min(target_date) AS first_date, max(target_date) AS last_date
FROM org_names
LEFT JOIN reports USING (company_id, warehouse_base_id)
GROUP BY ALL
