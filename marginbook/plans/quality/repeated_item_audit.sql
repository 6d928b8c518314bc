SELECT side, min(item_id) AS first_item_id, report_id, size, quantity, price, amount,
    count(*) AS item_count, sum(amount) - amount AS excess_amount
FROM items
GROUP BY side, report_id, size, quantity, price, amount
HAVING count(*) > 1
