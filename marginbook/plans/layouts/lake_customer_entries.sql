SELECT side, report_id, item_id, company_id, warehouse_base_id, target_date, title_code,
    size, quantity, price AS unit_price, amount
FROM entries
WHERE company_id IN (
    SELECT company_id FROM entries WHERE side = 'sales'
    GROUP BY company_id ORDER BY sum(sales) DESC, company_id LIMIT 3
)
