WITH sides AS (SELECT unnest(['sales', 'cost']) AS side)
SELECT side || '_daily_reports' AS table_name, count(report_id) AS row_count,
    count(*) FILTER (target_date >= '2024-08-21') AS recent_rows,
    count(DISTINCT company_id || '/' || warehouse_base_id) AS org_count,
    min(target_date) AS first_date, max(target_date) AS last_date
FROM sides LEFT JOIN reports USING (side)
GROUP BY side
UNION ALL BY NAME
SELECT side || '_daily_report_items' AS table_name, count(item_id) AS row_count
FROM sides LEFT JOIN items USING (side)
GROUP BY side
UNION ALL BY NAME
SELECT side || '_account_titles' AS table_name, count(title_id) AS row_count
FROM sides LEFT JOIN titles USING (side)
GROUP BY side
UNION ALL BY NAME
SELECT 'companies' AS table_name, count(*) AS row_count FROM companies
UNION ALL BY NAME
SELECT 'warehouse_bases' AS table_name, count(*) AS row_count FROM warehouse_bases
