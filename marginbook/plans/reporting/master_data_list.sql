SELECT table_name, id, row_number() OVER (PARTITION BY table_name ORDER BY id) AS list_no,
    code, name, disabled
FROM (
    SELECT 'companies' AS table_name, * FROM companies
    UNION ALL BY NAME
    SELECT 'warehouse_bases' AS table_name, * FROM warehouse_bases
    UNION ALL BY NAME
    SELECT 'sales_account_titles' AS table_name, * FROM sales_account_titles
    UNION ALL BY NAME
    SELECT 'cost_account_titles' AS table_name, * FROM cost_account_titles
)
