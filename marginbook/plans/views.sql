reports AS (
    SELECT 'sales' AS side, id AS report_id, company_id, warehouse_base_id, target_date,
        sales_account_title_id AS title_id, created_at, updated_at
    FROM sales_daily_reports
    UNION ALL
    SELECT 'cost', id, company_id, warehouse_base_id, target_date,
        cost_account_title_id, created_at, updated_at
    FROM cost_daily_reports
),
items AS (
    SELECT 'sales' AS side, id AS item_id, sales_daily_report_id AS report_id,
        size, quantity, price, amount, created_at, updated_at
    FROM sales_daily_report_items
    UNION ALL
    SELECT 'cost', id, cost_daily_report_id,
        size, quantity, cost_price, cost_amount, created_at, updated_at
    FROM cost_daily_report_items
),
titles AS (
    SELECT side, id AS title_id, code AS title_code, lower(strip_accents(code)) AS title_key
    FROM (
        SELECT 'sales' AS side, * FROM sales_account_titles
        UNION ALL
        SELECT 'cost', * FROM cost_account_titles
    )
),
company_names AS (SELECT id AS company_id, name AS company_name FROM companies),
warehouse_names AS (SELECT id AS warehouse_base_id, name AS warehouse_name FROM warehouse_bases),
org_names AS (SELECT * FROM company_names, warehouse_names),
entries AS (
    SELECT r.* EXCLUDE (created_at, updated_at), i.* EXCLUDE (side, report_id),
        t.title_code, t.title_key,
        if(side = 'sales', coalesce(amount, 0), 0) AS sales,
        if(side = 'cost', coalesce(amount, 0), 0) AS cost,
        if(side = 'sales', coalesce(quantity, 0), 0) AS sales_units,
        if(side = 'cost', coalesce(quantity, 0), 0) AS cost_units
    FROM reports r
    LEFT JOIN items i USING (side, report_id)
    LEFT JOIN titles t USING (side, title_id)
),
daily AS (
    SELECT company_id, warehouse_base_id, target_date, sum(sales) AS sales_amount,
        sum(cost) AS cost_amount, sum(sales - cost) AS profit_amount
    FROM entries
    GROUP BY ALL
),
calendar AS (
    SELECT day::DATE AS target_date
    FROM generate_series(DATE '2023-06-01', DATE '2024-09-30', INTERVAL 1 DAY) AS days(day)
),
trend_series AS (
    SELECT company_id, warehouse_base_id, target_date, coalesce(sales_amount, 0) AS sales_amount,
        coalesce(cost_amount, 0) AS cost_amount, coalesce(profit_amount, 0) AS profit_amount
    FROM (
        SELECT DISTINCT company_id, warehouse_base_id
        FROM daily
        WHERE target_date BETWEEN '2024-08-22' AND '2024-09-20'
    )
    JOIN calendar ON calendar.target_date BETWEEN '2024-08-22' AND '2024-09-20'
    LEFT JOIN daily USING (company_id, warehouse_base_id, target_date)
),
counted_postings AS (
    SELECT DISTINCT *, if(side = 'sales', amount, 0) AS sales, if(side = 'cost', amount, 0) AS cost
    FROM ledger_postings
    WHERE side IN ('sales', 'cost') AND company_id IS NOT NULL AND warehouse_base_id IS NOT NULL
        AND target_date IS NOT NULL AND amount IS NOT NULL
),
usable_changes AS (
    SELECT DISTINCT *
    FROM sales_item_changes
    WHERE change_kind = 'delete' OR sales_daily_report_id IN (SELECT id FROM sales_daily_reports)
),
merged_items AS (
    SELECT id, sales_daily_report_id, size, quantity, price, amount, created_at, updated_at
    FROM sales_daily_report_items
    WHERE id NOT IN (SELECT item_id FROM usable_changes)
    UNION ALL
    SELECT c.item_id, c.sales_daily_report_id, c.size, coalesce(c.quantity, 0),
        coalesce(c.price, 0)::DECIMAL(9, 3), coalesce(c.amount, 0),
        coalesce(i.created_at, min(c.changed_at) OVER (PARTITION BY c.item_id)), c.changed_at
    FROM usable_changes c
    LEFT JOIN sales_daily_report_items i ON i.id = c.item_id
    QUALIFY row_number() OVER (PARTITION BY c.item_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_kind != 'delete'
)
