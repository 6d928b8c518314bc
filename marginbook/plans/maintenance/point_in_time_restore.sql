WITH winners AS (
    SELECT *
    FROM usable_changes
    WHERE changed_at <= '2024-09-23 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
),
restored AS (
    SELECT id AS item_id, sales_daily_report_id AS report_id, quantity, amount
    FROM sales_daily_report_items
    WHERE id NOT IN (SELECT item_id FROM winners)
    UNION ALL
    SELECT item_id, sales_daily_report_id, quantity, amount FROM winners
    WHERE change_kind != 'delete'
)
SELECT report_id, count(item_id) AS item_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(amount), 0) AS total_amount, total_amount - earlier AS amount_change
FROM (SELECT report_id, sum(sales) AS earlier FROM entries WHERE side = 'sales' GROUP BY ALL)
LEFT JOIN restored USING (report_id)
GROUP BY report_id, earlier
