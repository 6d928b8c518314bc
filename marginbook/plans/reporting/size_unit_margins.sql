SELECT company_id, size,
    sum(sales_units)::BIGINT AS sales_quantity, sum(cost_units)::BIGINT AS cost_quantity,
    sum(sales) AS sales_amount, sum(cost) AS cost_amount,
    if(sales_quantity > 0, sales_amount / sales_quantity, NULL) AS unit_price,
    if(cost_quantity > 0, cost_amount / cost_quantity, NULL) AS unit_cost,
    if(sales_quantity > 0 AND cost_quantity > 0,
        sales_amount * cost_quantity < cost_amount * sales_quantity, NULL) AS underpriced
FROM entries
WHERE title_key = 'shipment' AND item_id IS NOT NULL
GROUP BY company_id, size
