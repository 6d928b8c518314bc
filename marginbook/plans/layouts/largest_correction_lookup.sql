SELECT item_id AS lookup_key, id IS NOT NULL AS found, sales_daily_report_id AS report_id,
    size, quantity, price, amount
FROM (
    SELECT item_id FROM sales_item_changes
    GROUP BY item_id ORDER BY max(amount) DESC NULLS LAST, item_id LIMIT 20
)
LEFT JOIN sales_daily_report_items ON id = item_id
