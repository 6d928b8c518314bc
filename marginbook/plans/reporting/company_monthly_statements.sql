SELECT company_id, target_month,
    (row_number() OVER (statement ORDER BY warehouse_base_id, title_id, size NULLS FIRST, price))::INT
        AS line_no,
    company_name, warehouse_base_id, warehouse_name, title_id, t.name AS title_name, size, price,
    item_count, quantity, amount, sum(amount) OVER statement AS statement_total
FROM (
    SELECT company_id, strftime(target_date, '%Y-%m') AS target_month, warehouse_base_id, title_id,
        size, price, count(*) AS item_count, sum(quantity) AS quantity, sum(amount) AS amount
    FROM entries
    WHERE side = 'sales' AND item_id IS NOT NULL AND target_date < '2024-09-01'
    GROUP BY ALL
)
LEFT JOIN company_names USING (company_id)
LEFT JOIN warehouse_names USING (warehouse_base_id)
LEFT JOIN sales_account_titles t ON t.id = title_id
WINDOW statement AS (PARTITION BY company_id, target_month)
