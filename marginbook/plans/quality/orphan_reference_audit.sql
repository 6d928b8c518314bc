WITH org_rows AS (
    SELECT side || '_daily_reports' AS table_name, report_id AS row_id, company_id,
        warehouse_base_id
    FROM reports
    UNION
    SELECT 'ledger_postings', posting_id, company_id, warehouse_base_id FROM ledger_postings
    UNION
    SELECT 'report_uploads', upload_id, company_id, warehouse_base_id FROM report_uploads
),
unmatched AS (
    SELECT table_name, 'company_id' AS column_name, row_id, company_id AS missing_id
    FROM org_rows ANTI JOIN company_names USING (company_id)
    UNION
    SELECT table_name, 'warehouse_base_id', row_id, warehouse_base_id
    FROM org_rows ANTI JOIN warehouse_names USING (warehouse_base_id)
    UNION
    SELECT side || '_daily_reports', side || '_account_title_id', report_id, title_id
    FROM reports ANTI JOIN titles USING (side, title_id)
    UNION
    SELECT side || '_daily_report_items', side || '_daily_report_id', item_id, report_id
    FROM items ANTI JOIN reports USING (side, report_id)
    UNION
    SELECT 'sales_item_changes', 'sales_daily_report_id', change_id, sales_daily_report_id
    FROM sales_item_changes ANTI JOIN sales_daily_reports ON id = sales_daily_report_id
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
