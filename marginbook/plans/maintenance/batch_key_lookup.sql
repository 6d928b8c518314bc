SELECT lookup_key, id IS NOT NULL AS found, count(id) OVER (PARTITION BY lookup_key) AS match_count,
    id AS item_id, size, quantity, price, amount
FROM (SELECT DISTINCT sales_daily_report_id AS lookup_key FROM sales_item_changes)
LEFT JOIN sales_daily_report_items ON sales_daily_report_id = lookup_key
WHERE lookup_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY id) = 1
