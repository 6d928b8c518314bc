SELECT side, item_id, report_id, size, quantity, price, amount,
    if(amount < 0, 'negative', 'too_large') AS reason
FROM items
WHERE amount NOT BETWEEN 0 AND 1000000
