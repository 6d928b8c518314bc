SELECT side, report_id, company_id, warehouse_base_id, target_date, title_id,
    coalesce(
        list({id: item_id, size: size, quantity: quantity, price: price, amount: amount}
            ORDER BY item_id) FILTER (item_id IS NOT NULL),
        []
    ) AS report_items,
    count(item_id) AS item_count, coalesce(sum(amount), 0) AS total_amount
FROM entries
WHERE target_date BETWEEN '2024-08-22' AND '2024-09-20'
GROUP BY ALL
