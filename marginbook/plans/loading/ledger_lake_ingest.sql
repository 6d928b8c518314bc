SELECT table_name, coalesce(strftime(target_date, '%Y-%m'), 'none') AS target_month,
    count(*) AS row_count, min(id) AS min_id, max(id) AS max_id, sum(amount) AS total_amount
FROM (
    SELECT side || '_daily_report_items' AS table_name, item_id AS id, target_date, amount
    FROM items
    LEFT JOIN reports USING (side, report_id)
    UNION ALL
    SELECT side || '_daily_reports', report_id, target_date, NULL FROM reports
    UNION ALL
    SELECT side || '_account_titles', title_id, NULL, NULL FROM titles
    UNION ALL
    SELECT 'companies', id, NULL, NULL FROM companies
    UNION ALL
    SELECT 'warehouse_bases', id, NULL, NULL FROM warehouse_bases
)
GROUP BY ALL
