WITH paged AS (
    SELECT *, (row_number() OVER (report ORDER BY item_id) - 1) // 100000 + 1 AS page_no,
        (count(*) OVER report - 1) // 100000 + 1 AS page_count,
        count(item_id) OVER report AS item_count,
        coalesce(sum(amount) OVER report, 0) AS total_amount
    FROM entries
    WINDOW report AS (PARTITION BY side, report_id)
)
SELECT side, report_id, company_id, warehouse_base_id, target_date, title_id,
    page_no, page_count, item_count, total_amount,
    coalesce(
        list({id: item_id, size: size, quantity: quantity, price: price, amount: amount}
            ORDER BY item_id) FILTER (item_id IS NOT NULL),
        []
    ) AS report_items
FROM paged
GROUP BY ALL
