SELECT company_id, warehouse_base_id, target_date,
    count(*) FILTER (side = 'sales') AS sales_reports,
    count(*) FILTER (side = 'cost') AS cost_reports
FROM reports
GROUP BY ALL
