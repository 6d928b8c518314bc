SELECT side, report_id, item_id, company_id, warehouse_base_id, target_date, title_code,
    size, quantity, price AS unit_price, amount
FROM entries
