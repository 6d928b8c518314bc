shipments AS (
    SELECT target_date, company_id, warehouse_base_id, company_name, warehouse_name,
        sum(sales) AS sales_amount, sum(cost) AS cost_amount, sum(sales - cost) AS profit_amount,
        if(sum(sales) > 0, 100 * sum(sales - cost) / sum(sales), 0) AS profit_margin,
        sum(sales_units)::BIGINT AS sales_quantity, sum(cost_units)::BIGINT AS cost_quantity
    FROM entries
    JOIN org_names USING (company_id, warehouse_base_id)
    WHERE title_key = 'shipment'
    GROUP BY ALL
)
